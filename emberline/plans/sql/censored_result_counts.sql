SELECT p.tract, p.block_group, p.year, p.inspection_result, count(*) AS n_inspections
FROM placed_findings p JOIN area_year_fire_labels l USING (tract, block_group, year)
WHERE p.inspection_date IS NOT NULL AND p.inspection_result IS NOT NULL
  AND p.inspection_date <= coalesce(l.first_fire, l.period_end)
GROUP BY ALL
