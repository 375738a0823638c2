-- Commercial segment findings with the address of their parcel.
SELECT DISTINCT c.parcel, c.inspection_date, year(c.inspection_date)::INTEGER AS year, c.inspection_result, c.violation,
       a.propertyhousenum AS house_number, a.propertyaddress AS street
FROM (
  SELECT parcel, inspection_result, violation, CASE
      WHEN inspection_date ~ '^\d{4}-\d{2}-\d{2}$' THEN try_strptime(inspection_date, '%Y-%m-%d')::DATE
      WHEN inspection_date ~ '^\d{2}/\d{2}/\d{4}$' THEN try_strptime(inspection_date, '%m/%d/%Y')::DATE
      WHEN inspection_date ~ '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$' THEN try_strptime(inspection_date, '%Y-%m-%dT%H:%M:%S')::DATE
    END AS inspection_date
  FROM inspections
) c JOIN clean_assessments_commercial a ON a.parid = c.parcel
WHERE c.inspection_date IS NOT NULL AND c.inspection_result IS NOT NULL AND c.violation IS NOT NULL
  AND a.propertyhousenum IS NOT NULL AND a.propertyaddress IS NOT NULL
