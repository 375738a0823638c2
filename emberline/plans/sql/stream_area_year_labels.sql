SELECT g.tract, g.block_group, year(d.call_date)::INTEGER AS year, max(d.fire) AS fire,
       min(CASE WHEN d.fire = 1 THEN d.call_date END) AS first_fire, count(DISTINCT (d.call_date, d.code)) AS n_calls
FROM stream_incident_dedup d
JOIN (SELECT DISTINCT a.house_number, a.street, p.tract, p.block_group
      FROM address_parcel_crosswalk a JOIN parcel_crosswalk p ON p.pin = a.parid) g
  ON g.house_number = d.house_number AND g.street = d.street
GROUP BY ALL
