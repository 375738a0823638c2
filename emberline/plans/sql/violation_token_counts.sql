SELECT tract, block_group, year, token, count(*) AS n_inspections
FROM (
  SELECT p.tract, p.block_group, p.year, unnest(list_distinct(string_split(p.violation, ' :: '))) AS token
  FROM placed_findings p JOIN area_year_fire_labels l USING (tract, block_group, year)
  WHERE p.inspection_date IS NOT NULL AND p.violation IS NOT NULL
    AND p.inspection_date <= coalesce(l.first_fire, l.period_end)
) t GROUP BY ALL
