SELECT tract, block_group, year,
  CASE WHEN year <= 2015 THEN 'train' WHEN year <= 2016 THEN 'validate' ELSE 'test' END AS split
FROM area_year_fire_labels WHERE year <= 2017
