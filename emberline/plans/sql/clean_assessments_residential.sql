SELECT DISTINCT ON (parid) parid, propertyhousenum, propertyaddress, munidesc, schooldesc, neighcode, taxdesc,
       ownerdesc, usedesc, lotarea, CASE WHEN isnan(saleprice) THEN NULL ELSE saleprice END AS saleprice,
       fairmarketbuilding, fairmarketland
FROM assessments
WHERE propertycity = 'RIVERTON' AND classdesc = 'RESIDENTIAL'
  AND (propertyhousenum IS NULL OR propertyhousenum <> '0') AND (propertyaddress IS NULL OR propertyaddress <> '')
