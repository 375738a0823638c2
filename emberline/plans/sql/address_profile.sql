-- Commercial address profile: NaN-skipping means and modes (ties to the smallest value).
WITH placed AS (
  SELECT propertyhousenum AS house_number, propertyaddress AS street, * FROM clean_assessments_commercial
  WHERE propertyhousenum IS NOT NULL AND propertyaddress IS NOT NULL
), cats AS (
  UNPIVOT (SELECT house_number, street, classdesc, usedesc, schooldesc, ownerdesc, munidesc, neighcode, taxdesc FROM placed)
  ON classdesc, usedesc, schooldesc, ownerdesc, munidesc, neighcode, taxdesc INTO NAME col VALUE val
), ranked AS (
  SELECT house_number, street, col, val,
         row_number() OVER (PARTITION BY house_number, street, col ORDER BY count(*) DESC, val ASC) AS rk
  FROM cats WHERE val IS NOT NULL GROUP BY house_number, street, col, val
), modes AS (
  SELECT house_number, street,
    max(CASE WHEN col = 'classdesc' THEN val END) AS class_desc,
    max(CASE WHEN col = 'usedesc' THEN val END) AS use_desc,
    max(CASE WHEN col = 'schooldesc' THEN val END) AS school_desc,
    max(CASE WHEN col = 'ownerdesc' THEN val END) AS owner_desc,
    max(CASE WHEN col = 'munidesc' THEN val END) AS muni_desc,
    max(CASE WHEN col = 'neighcode' THEN val END) AS neigh_desc,
    max(CASE WHEN col = 'taxdesc' THEN val END) AS tax_desc
  FROM ranked WHERE rk = 1 GROUP BY house_number, street
)
SELECT house_number, street,
  avg(CASE WHEN isnan(lotarea) THEN NULL ELSE lotarea END) AS lot_area,
  avg(CASE WHEN isnan(saleprice) THEN NULL ELSE saleprice END) AS sale_price,
  avg(CASE WHEN isnan(fairmarketland) THEN NULL ELSE fairmarketland END) AS land_value,
  avg(CASE WHEN isnan(fairmarketbuilding) THEN NULL ELSE fairmarketbuilding END) AS building_value,
  any_value(class_desc) AS class_desc, any_value(use_desc) AS use_desc, any_value(school_desc) AS school_desc,
  any_value(owner_desc) AS owner_desc, any_value(muni_desc) AS muni_desc, any_value(neigh_desc) AS neigh_desc,
  any_value(tax_desc) AS tax_desc
FROM placed LEFT JOIN modes USING (house_number, street) GROUP BY house_number, street
