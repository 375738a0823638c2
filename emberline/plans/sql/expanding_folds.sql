-- Period mode, k = 3, over training years (<= 2015).
WITH r AS (SELECT tract, block_group, year FROM area_year_fire_labels WHERE year <= 2015),
yrs AS (SELECT year, row_number() OVER (ORDER BY year) - 1 AS pos, count(*) OVER () AS m FROM (SELECT DISTINCT year FROM r) t),
f AS (SELECT range AS fold FROM range(0, 3))
SELECT f.fold::INTEGER AS fold, r.tract, r.block_group, r.year,
  CASE WHEN y.pos >= y.m - (3 - f.fold) * (y.m // 4) AND y.pos < y.m - (3 - f.fold) * (y.m // 4) + y.m // 4 THEN 'test' ELSE 'train' END AS role
FROM r JOIN yrs y USING (year) CROSS JOIN f
WHERE y.m // 4 > 0 AND y.pos < y.m - (3 - f.fold) * (y.m // 4) + y.m // 4
