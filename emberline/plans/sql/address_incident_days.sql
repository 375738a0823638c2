WITH calls AS (
  SELECT * FROM commercial_incidents WHERE (house_number, street) IN (SELECT (house_number, street) FROM address_profile)
), days AS (
  SELECT house_number, street, call_date, max(fire) AS fire, count(*) FILTER (WHERE fire = 0) AS nonfire_calls,
         count(DISTINCT CASE WHEN fire = 0 THEN code END) AS distinct_codes
  FROM calls GROUP BY ALL
)
SELECT d.house_number, d.street, d.call_date, d.fire, d.nonfire_calls, d.distinct_codes,
  (SELECT count(*) FROM commercial_inspections i WHERE i.house_number = d.house_number AND i.street = d.street
     AND i.year = year(d.call_date) AND i.inspection_date <= d.call_date) AS inspections_to_date
FROM days d
