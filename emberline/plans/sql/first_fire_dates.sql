SELECT tract, block_group, year, min(call_date) AS first_fire, count(DISTINCT call_date) AS n_fire_days
FROM incident_block_groups WHERE fire = 1 GROUP BY ALL
