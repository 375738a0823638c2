SELECT i.tract, i.block_group, i.year, i.code, count(*) AS n_calls
FROM incident_block_groups i JOIN area_year_fire_labels l USING (tract, block_group, year)
WHERE i.fire = 0 AND i.code IS NOT NULL AND i.call_date <= coalesce(l.first_fire, l.period_end)
GROUP BY ALL
