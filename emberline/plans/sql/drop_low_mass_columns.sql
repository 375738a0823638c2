WITH feats AS (
  SELECT year, 'code=' || k AS feature, v FROM (SELECT year, unnest(map_keys(code_counts)) AS k, unnest(map_values(code_counts)) AS v FROM area_year_panel)
  UNION ALL SELECT year, 'result=' || k, v FROM (SELECT year, unnest(map_keys(result_counts)) AS k, unnest(map_values(result_counts)) AS v FROM area_year_panel)
  UNION ALL SELECT year, 'token=' || k, v FROM (SELECT year, unnest(map_keys(violation_counts)) AS k, unnest(map_values(violation_counts)) AS v FROM area_year_panel)
), n AS (SELECT count(*) AS n FROM area_year_panel WHERE year <= 2015)
SELECT feature, sum(CASE WHEN year <= 2015 THEN v ELSE 0 END)::BIGINT AS total,
       sum(CASE WHEN year <= 2015 THEN v ELSE 0 END) >= (SELECT n FROM n) * 0.0001 AS kept
FROM feats GROUP BY feature
