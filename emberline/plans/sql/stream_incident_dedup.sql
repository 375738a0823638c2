-- Recent-layout calls, per-row residential rules (no rare-code rule), deduplicated.
SELECT DISTINCT house_number, street, call_date, code, CASE WHEN starts_with(code, '1') THEN 1 ELSE 0 END AS fire
FROM dated_calls
WHERE source = 'recent' AND call_date IS NOT NULL
  AND (code IS NULL OR code NOT IN ('540 - Animal rescue', '5532 - Station tour for school', '353 - Person stuck in elevator'))
