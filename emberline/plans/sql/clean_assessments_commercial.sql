SELECT DISTINCT ON (parid) parid, propertyhousenum, propertyaddress, munidesc, classdesc, usedesc, schooldesc,
       ownerdesc, neighcode, taxdesc, lotarea, CASE WHEN isnan(saleprice) THEN NULL ELSE saleprice END AS saleprice,
       fairmarketland, fairmarketbuilding
FROM assessments
WHERE propertycity = 'RIVERTON' AND regexp_matches(munidesc, 'Ward|Ashgrove|Kellsburg')
  AND (classdesc IS NULL OR classdesc <> 'RESIDENTIAL')
  AND (propertyhousenum IS NULL OR propertyhousenum <> '0') AND (propertyaddress IS NULL OR propertyaddress <> '')
