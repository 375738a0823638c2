WITH calls AS (
  SELECT house_number, street, year(call_date)::INTEGER AS year, count(*) AS n_calls,
         count(*) FILTER (WHERE fire = 1) AS fire_calls, min(CASE WHEN fire = 1 THEN call_date END) AS first_fire
  FROM commercial_incidents WHERE (house_number, street) IN (SELECT (house_number, street) FROM address_profile)
  GROUP BY ALL
), insp AS (
  SELECT house_number, street, year, count(*) AS inspections FROM commercial_inspections GROUP BY ALL
)
SELECT house_number, street, year, coalesce(n_calls, 0) AS n_calls, coalesce(fire_calls, 0) AS fire_calls,
       first_fire, coalesce(inspections, 0) AS inspections
FROM calls FULL JOIN insp USING (house_number, street, year)
