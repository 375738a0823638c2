-- Each call in the census block that holds most parcels of its address.
WITH votes AS (
  SELECT propertyhousenum AS house_number, propertyaddress AS street, tractce10 AS tract, blockce10 AS block,
         count(DISTINCT pin) AS n_parcels
  FROM assessments JOIN parcels ON pin = parid
  WHERE tractce10 IS NOT NULL AND blockce10 IS NOT NULL
  GROUP BY ALL
), places AS (
  SELECT *, row_number() OVER (PARTITION BY house_number, street ORDER BY n_parcels DESC, tract, block) AS place FROM votes
)
SELECT tract, block, call_date, code, fire, count(*) AS n_calls
FROM clean_incidents c LEFT JOIN places p ON p.house_number = c.house_number AND p.street = c.street AND place = 1
GROUP BY ALL
