-- Block-group modes (ties to the smallest value), NaN-skipping means, and census counts.
WITH placed AS (
  SELECT g.tract, g.block_group, r.* FROM clean_assessments_residential r JOIN parcel_crosswalk g ON g.pin = r.parid
), cats AS (
  UNPIVOT (SELECT tract, block_group, munidesc, schooldesc, neighcode, taxdesc, ownerdesc, usedesc FROM placed)
  ON munidesc, schooldesc, neighcode, taxdesc, ownerdesc, usedesc INTO NAME col VALUE val
), ranked AS (
  SELECT tract, block_group, col, val,
         row_number() OVER (PARTITION BY tract, block_group, col ORDER BY count(*) DESC, val ASC) AS rk
  FROM cats WHERE val IS NOT NULL GROUP BY tract, block_group, col, val
), modes AS (
  SELECT tract, block_group,
    max(CASE WHEN col = 'munidesc' THEN val END) AS muni_desc,
    max(CASE WHEN col = 'schooldesc' THEN val END) AS school_desc,
    max(CASE WHEN col = 'neighcode' THEN val END) AS neigh_desc,
    max(CASE WHEN col = 'taxdesc' THEN val END) AS tax_desc,
    max(CASE WHEN col = 'ownerdesc' THEN val END) AS owner_desc,
    max(CASE WHEN col = 'usedesc' THEN val END) AS use_desc
  FROM ranked WHERE rk = 1 GROUP BY tract, block_group
), means AS (
  SELECT tract, block_group,
    avg(CASE WHEN isnan(lotarea) THEN NULL ELSE lotarea END) AS lot_area,
    avg(CASE WHEN isnan(saleprice) THEN NULL ELSE saleprice END) AS sale_price,
    avg(CASE WHEN isnan(fairmarketbuilding) THEN NULL ELSE fairmarketbuilding END) AS building_value,
    avg(CASE WHEN isnan(fairmarketland) THEN NULL ELSE fairmarketland END) AS land_value
  FROM placed GROUP BY tract, block_group
)
SELECT m.tract, m.block_group, o.muni_desc, o.school_desc, o.neigh_desc, o.tax_desc, o.owner_desc, o.use_desc,
       m.lot_area, m.sale_price, m.building_value, m.land_value, c.* EXCLUDE (tract, block_group)
FROM means m LEFT JOIN modes o USING (tract, block_group) JOIN land_census c USING (tract, block_group)
