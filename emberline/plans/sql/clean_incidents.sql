-- Residential segment: code denylist (nulls kept), dated rows, rare codes dropped, deduplicated.
WITH kept AS (
  SELECT * FROM dated_calls
  WHERE call_date IS NOT NULL
    AND (code IS NULL OR code NOT IN ('540 - Animal rescue', '5532 - Station tour for school', '353 - Person stuck in elevator'))
), rare AS (
  SELECT code FROM kept WHERE code IS NOT NULL GROUP BY code
  HAVING count(*) < 20 AND NOT starts_with(code, '1')
)
SELECT DISTINCT house_number, street, call_date, code,
       CASE WHEN starts_with(code, '1') THEN 1 ELSE 0 END AS fire
FROM kept WHERE code IS NULL OR code NOT IN (SELECT code FROM rare)
