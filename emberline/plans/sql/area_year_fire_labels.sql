SELECT p.tract, p.block_group, y.year::INTEGER AS year, make_date(y.year::INTEGER, 12, 31) AS period_end,
       CASE WHEN f.first_fire IS NULL THEN 0 ELSE 1 END AS fire, f.first_fire
FROM area_profile p CROSS JOIN range(2008, 2018) y(year)
LEFT JOIN first_fire_dates f ON f.tract = p.tract AND f.block_group = p.block_group AND f.year = y.year
