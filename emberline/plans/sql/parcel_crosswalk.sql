SELECT DISTINCT pin, tractce10 AS tract, CAST(substr(CAST(blockce10 AS VARCHAR), 1, 1) AS INTEGER) AS block_group
FROM parcels
WHERE geo_name_cousub = 'Riverton city' AND pin IS NOT NULL AND pin NOT IN (' ', 'COMMON GROUND')
  AND NOT contains(pin, 'County') AND tractce10 IS NOT NULL AND blockce10 IS NOT NULL
