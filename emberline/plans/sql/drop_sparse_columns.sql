WITH c AS (
  SELECT count(*) AS total, count(parid) AS parid, count(propertyhousenum) AS propertyhousenum, count(propertyaddress) AS propertyaddress,
    count(propertycity) AS propertycity, count(propertyzip) AS propertyzip, count(munidesc) AS munidesc, count(schooldesc) AS schooldesc,
    count(ownerdesc) AS ownerdesc, count(classdesc) AS classdesc, count(usedesc) AS usedesc, count(neighcode) AS neighcode,
    count(taxdesc) AS taxdesc, count(*) FILTER (WHERE NOT isnan(lotarea)) AS lotarea, count(*) FILTER (WHERE NOT isnan(saleprice)) AS saleprice,
    count(saledate) AS saledate, count(*) FILTER (WHERE NOT isnan(fairmarketland)) AS fairmarketland,
    count(*) FILTER (WHERE NOT isnan(fairmarketbuilding)) AS fairmarketbuilding, count(legal2) AS legal2,
    count(changenoticeaddress4) AS changenoticeaddress4
  FROM assessments
), u AS (UNPIVOT (SELECT * FROM c) ON COLUMNS(* EXCLUDE (total)) INTO NAME column_name VALUE non_null)
SELECT column_name, non_null, (non_null >= 4000 OR non_null >= 0.15 * total OR column_name = 'parid') AS kept FROM u
