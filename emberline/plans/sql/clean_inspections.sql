-- Residential segment: findings on crosswalk parcels, dated, one row per distinct finding.
SELECT DISTINCT parcel, inspection_date, year(inspection_date)::INTEGER AS year, inspection_result, violation
FROM (
  SELECT parcel, inspection_result, violation, CASE
      WHEN inspection_date ~ '^\d{4}-\d{2}-\d{2}$' THEN try_strptime(inspection_date, '%Y-%m-%d')::DATE
      WHEN inspection_date ~ '^\d{2}/\d{2}/\d{4}$' THEN try_strptime(inspection_date, '%m/%d/%Y')::DATE
      WHEN inspection_date ~ '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$' THEN try_strptime(inspection_date, '%Y-%m-%dT%H:%M:%S')::DATE
    END AS inspection_date
  FROM inspections WHERE parcel IN (SELECT parid FROM address_parcel_crosswalk)
) t
