-- Every raw call once, under the first outcome that applies.
WITH judged AS (
  SELECT source, code, house_number, street, call_date,
    coalesce(code IN ('540 - Animal rescue', '5532 - Station tour for school', '353 - Person stuck in elevator'), false)
    OR coalesce(regexp_replace(descript, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN
         ('EMS call, adult patient', 'Vehicle crash, injuries', 'Vehicle crash, no injuries',
          'Lockout', 'Cancelled en route', 'Car fire'), false) AS denied
  FROM dated_calls
), rare AS (
  SELECT code FROM judged WHERE NOT denied AND call_date IS NOT NULL AND code IS NOT NULL
  GROUP BY code HAVING count(*) < 20 AND NOT starts_with(code, '1')
)
SELECT source, year(call_date)::INTEGER AS year,
  CASE WHEN denied THEN 'denied' WHEN call_date IS NULL THEN 'undated'
       WHEN coalesce(code IN (SELECT code FROM rare), false) THEN 'rare_code'
       WHEN EXISTS (SELECT 1 FROM address_profile p WHERE p.house_number = j.house_number AND p.street = j.street) THEN 'linked'
       WHEN EXISTS (SELECT 1 FROM assessments a WHERE a.propertyhousenum = j.house_number AND a.propertyaddress = j.street)
         THEN 'out_of_scope' ELSE 'unknown_address' END AS outcome,
  count(*) AS n_calls, count(*) FILTER (WHERE starts_with(code, '1')) AS n_fires
FROM judged j GROUP BY ALL
