-- Calls with the date part parsed by the three accepted formats.
SELECT *, CASE
    WHEN d ~ '^\d{4}-\d{2}-\d{2}$' THEN try_strptime(d, '%Y-%m-%d')::DATE
    WHEN d ~ '^\d{2}/\d{2}/\d{4}$' THEN try_strptime(d, '%m/%d/%Y')::DATE
    WHEN d ~ '^\d{2}/\d{2}/\d{2}$' THEN try_strptime(substr(d, 1, 6) || '20' || substr(d, 7, 2), '%m/%d/%Y')::DATE
  END AS call_date
FROM (SELECT *, split_part(call_created_date, ' ', 1) AS d FROM normalized_calls) t
