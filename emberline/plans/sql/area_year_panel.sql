-- Labels with censored count maps, lien measures of the same tax year and the static profile.
WITH codes AS (
  SELECT tract, block_group, year, map(list(code ORDER BY code), list(n_calls ORDER BY code)) AS m, sum(n_calls) AS s
  FROM censored_code_counts GROUP BY ALL
), results AS (
  SELECT tract, block_group, year, map(list(inspection_result ORDER BY inspection_result), list(n_inspections ORDER BY inspection_result)) AS m, sum(n_inspections) AS s
  FROM censored_result_counts GROUP BY ALL
), tokens AS (
  SELECT tract, block_group, year, map(list(token ORDER BY token), list(n_inspections ORDER BY token)) AS m
  FROM violation_token_counts GROUP BY ALL
)
SELECT l.tract, l.block_group, l.year, l.fire,
       coalesce(codes.s, 0)::BIGINT AS nonfire_calls, coalesce(results.s, 0)::BIGINT AS inspections,
       coalesce(codes.m, MAP {}) AS code_counts, coalesce(results.m, MAP {}) AS result_counts,
       coalesce(tokens.m, MAP {}) AS violation_counts,
       coalesce(lm.amount, 0.0) AS lien_amount, coalesce(lm.satisfied, 0) AS liens_satisfied,
       coalesce(lm.n_liens, 0) AS n_liens, p.* EXCLUDE (tract, block_group)
FROM area_year_fire_labels l
LEFT JOIN codes USING (tract, block_group, year)
LEFT JOIN results USING (tract, block_group, year)
LEFT JOIN tokens USING (tract, block_group, year)
LEFT JOIN lien_year_measures lm ON lm.tract = l.tract AND lm.block_group = l.block_group AND lm.tax_year = l.year
JOIN area_profile p ON p.tract = l.tract AND p.block_group = l.block_group
