-- The four census extracts without code row, totals, state and county, fully outer merged.
WITH acs_income_c AS (
  SELECT TRY_CAST(tract AS INTEGER) AS tract, TRY_CAST(block_group AS INTEGER) AS block_group,
    CASE WHEN b19001_002e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b19001_002e) AS BIGINT) END AS b19001_002e,
    CASE WHEN b19001_003e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b19001_003e) AS BIGINT) END AS b19001_003e,
    CASE WHEN b19001_004e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b19001_004e) AS BIGINT) END AS b19001_004e,
    CASE WHEN b19001_005e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b19001_005e) AS BIGINT) END AS b19001_005e,
    CASE WHEN b19001_006e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b19001_006e) AS BIGINT) END AS b19001_006e,
    CASE WHEN b19001_007e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b19001_007e) AS BIGINT) END AS b19001_007e,
    CASE WHEN b19001_008e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b19001_008e) AS BIGINT) END AS b19001_008e,
    CASE WHEN b19001_009e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b19001_009e) AS BIGINT) END AS b19001_009e,
    CASE WHEN b19001_010e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b19001_010e) AS BIGINT) END AS b19001_010e,
    CASE WHEN b19001_011e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b19001_011e) AS BIGINT) END AS b19001_011e,
    CASE WHEN b19001_012e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b19001_012e) AS BIGINT) END AS b19001_012e,
    CASE WHEN b19001_013e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b19001_013e) AS BIGINT) END AS b19001_013e,
    CASE WHEN b19001_014e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b19001_014e) AS BIGINT) END AS b19001_014e,
    CASE WHEN b19001_015e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b19001_015e) AS BIGINT) END AS b19001_015e,
    CASE WHEN b19001_016e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b19001_016e) AS BIGINT) END AS b19001_016e,
    CASE WHEN b19001_017e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b19001_017e) AS BIGINT) END AS b19001_017e
  FROM acs_income WHERE lower(tract) <> 'tract' AND lower(block_group) <> 'block group'
),
acs_occupancy_c AS (
  SELECT TRY_CAST(tract AS INTEGER) AS tract, TRY_CAST(block_group AS INTEGER) AS block_group,
    CASE WHEN b25002_002e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25002_002e) AS BIGINT) END AS b25002_002e,
    CASE WHEN b25002_003e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25002_003e) AS BIGINT) END AS b25002_003e
  FROM acs_occupancy WHERE lower(tract) <> 'tract' AND lower(block_group) <> 'block group'
),
acs_year_built_c AS (
  SELECT TRY_CAST(tract AS INTEGER) AS tract, TRY_CAST(block_group AS INTEGER) AS block_group,
    CASE WHEN b25034_002e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25034_002e) AS BIGINT) END AS b25034_002e,
    CASE WHEN b25034_003e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25034_003e) AS BIGINT) END AS b25034_003e,
    CASE WHEN b25034_004e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25034_004e) AS BIGINT) END AS b25034_004e,
    CASE WHEN b25034_005e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25034_005e) AS BIGINT) END AS b25034_005e,
    CASE WHEN b25034_006e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25034_006e) AS BIGINT) END AS b25034_006e,
    CASE WHEN b25034_007e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25034_007e) AS BIGINT) END AS b25034_007e,
    CASE WHEN b25034_008e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25034_008e) AS BIGINT) END AS b25034_008e,
    CASE WHEN b25034_009e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25034_009e) AS BIGINT) END AS b25034_009e,
    CASE WHEN b25034_010e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25034_010e) AS BIGINT) END AS b25034_010e,
    CASE WHEN b25034_011e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25034_011e) AS BIGINT) END AS b25034_011e
  FROM acs_year_built WHERE lower(tract) <> 'tract' AND lower(block_group) <> 'block group'
),
acs_year_moved_in_c AS (
  SELECT TRY_CAST(tract AS INTEGER) AS tract, TRY_CAST(block_group AS INTEGER) AS block_group,
    CASE WHEN b25038_002e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25038_002e) AS BIGINT) END AS b25038_002e,
    CASE WHEN b25038_003e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25038_003e) AS BIGINT) END AS b25038_003e,
    CASE WHEN b25038_004e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25038_004e) AS BIGINT) END AS b25038_004e,
    CASE WHEN b25038_005e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25038_005e) AS BIGINT) END AS b25038_005e,
    CASE WHEN b25038_006e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25038_006e) AS BIGINT) END AS b25038_006e,
    CASE WHEN b25038_007e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25038_007e) AS BIGINT) END AS b25038_007e,
    CASE WHEN b25038_008e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25038_008e) AS BIGINT) END AS b25038_008e,
    CASE WHEN b25038_009e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25038_009e) AS BIGINT) END AS b25038_009e,
    CASE WHEN b25038_010e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25038_010e) AS BIGINT) END AS b25038_010e,
    CASE WHEN b25038_011e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25038_011e) AS BIGINT) END AS b25038_011e,
    CASE WHEN b25038_012e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25038_012e) AS BIGINT) END AS b25038_012e,
    CASE WHEN b25038_013e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25038_013e) AS BIGINT) END AS b25038_013e,
    CASE WHEN b25038_014e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25038_014e) AS BIGINT) END AS b25038_014e,
    CASE WHEN b25038_015e ~ '^\s*[+-]?\d+\s*$' THEN CAST(trim(b25038_015e) AS BIGINT) END AS b25038_015e
  FROM acs_year_moved_in WHERE lower(tract) <> 'tract' AND lower(block_group) <> 'block group'
)
SELECT tract, block_group, b19001_002e, b19001_003e, b19001_004e, b19001_005e, b19001_006e, b19001_007e, b19001_008e, b19001_009e, b19001_010e, b19001_011e, b19001_012e, b19001_013e, b19001_014e, b19001_015e, b19001_016e, b19001_017e, b25002_002e, b25002_003e, b25034_002e, b25034_003e, b25034_004e, b25034_005e, b25034_006e, b25034_007e, b25034_008e, b25034_009e, b25034_010e, b25034_011e, b25038_002e, b25038_003e, b25038_004e, b25038_005e, b25038_006e, b25038_007e, b25038_008e, b25038_009e, b25038_010e, b25038_011e, b25038_012e, b25038_013e, b25038_014e, b25038_015e
FROM acs_income_c FULL JOIN acs_occupancy_c USING (tract, block_group)
  FULL JOIN acs_year_built_c USING (tract, block_group)
  FULL JOIN acs_year_moved_in_c USING (tract, block_group)
WHERE tract IS NOT NULL AND block_group IS NOT NULL
