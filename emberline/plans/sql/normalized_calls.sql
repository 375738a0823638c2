-- Both call layouts in one shape: trimmed number, scrubbed street, code and raw date text.
SELECT source, call_no, house_number,
       regexp_replace(split_part(regexp_replace(replace(replace(replace(street0, ', RVT', ''), ', R', ''), ',', ''), '#.*', '', 's'), '/', 1),
                      '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS street,
       code, descript, call_created_date, street_type
FROM (
  SELECT 'recent' AS source, call_no,
         regexp_replace(number, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS house_number,
         regexp_replace(street, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS street0,
         regexp_replace(full_code, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS code,
         descript, call_created_date, '' AS street_type
  FROM incidents
  UNION ALL
  SELECT 'legacy', call_no,
         regexp_replace(number, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'),
         CASE WHEN st_type IS NULL THEN regexp_replace(street, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')
              ELSE regexp_replace(street, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') || ' ' ||
                   CASE WHEN regexp_replace(st_type, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') = 'AV' THEN 'AVE'
                        ELSE regexp_replace(st_type, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END END,
         regexp_replace(replace(full_code, '  -', ' -'), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'),
         descript, call_created_date,
         coalesce(CASE WHEN regexp_replace(st_type, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') = 'AV' THEN 'AVE'
                       ELSE regexp_replace(st_type, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END, '')
  FROM incidents_legacy
) raw
