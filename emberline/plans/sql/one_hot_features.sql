WITH vals AS (
  UNPIVOT (SELECT tract, block_group, muni_desc, school_desc, neigh_desc, tax_desc, owner_desc, use_desc FROM area_profile)
  ON muni_desc, school_desc, neigh_desc, tax_desc, owner_desc, use_desc INTO NAME col VALUE val
), rows_ AS (
  SELECT l.tract, l.block_group, l.year, v.col, v.val FROM area_year_fire_labels l JOIN vals v USING (tract, block_group)
  WHERE v.val IS NOT NULL
), vocab AS (SELECT DISTINCT col, val FROM rows_ WHERE year <= 2015)
SELECT tract, block_group, year, col || '=' || val AS feature FROM rows_ WHERE (col, val) IN (SELECT (col, val) FROM vocab)
