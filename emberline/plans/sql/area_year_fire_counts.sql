-- Dense block group x year table with censored call and inspection counts (years 2008..2017).
WITH grid AS (
  SELECT DISTINCT tract, block_group, y.year FROM parcel_crosswalk, range(2008, 2018) y(year)
), lab AS (
  SELECT g.tract, g.block_group, g.year::INTEGER AS year, f.first_fire,
         coalesce(f.first_fire, make_date(g.year::INTEGER, 12, 31)) AS cut
  FROM grid g LEFT JOIN first_fire_dates f USING (tract, block_group, year)
), calls AS (
  SELECT l.tract, l.block_group, l.year, count(*) AS n
  FROM incident_block_groups i JOIN lab l USING (tract, block_group, year)
  WHERE i.fire = 0 AND i.call_date <= l.cut GROUP BY ALL
), insp AS (
  SELECT l.tract, l.block_group, l.year, count(*) AS n
  FROM clean_inspections c JOIN parcel_crosswalk p ON p.pin = c.parcel
  JOIN lab l ON l.tract = p.tract AND l.block_group = p.block_group AND l.year = c.year
  WHERE c.inspection_date <= l.cut GROUP BY ALL
)
SELECT l.tract, l.block_group, l.year, CASE WHEN l.first_fire IS NULL THEN 0 ELSE 1 END AS fire,
       l.first_fire, coalesce(calls.n, 0) AS nonfire_calls, coalesce(insp.n, 0) AS inspections
FROM lab l LEFT JOIN calls USING (tract, block_group, year) LEFT JOIN insp USING (tract, block_group, year)
