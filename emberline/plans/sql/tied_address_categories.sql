-- Address categories whose highest vote count is shared by two or more values.
WITH addressed AS (
  SELECT propertyhousenum AS house_number, propertyaddress AS street, classdesc AS class_desc, usedesc AS use_desc,
    schooldesc AS school_desc, ownerdesc AS owner_desc, munidesc AS muni_desc, neighcode AS neigh_desc, taxdesc AS tax_desc
  FROM clean_assessments_commercial WHERE propertyhousenum IS NOT NULL AND propertyaddress IS NOT NULL
), vote AS (
  SELECT house_number, street, category, value, count(*) AS n_parcels
  FROM (UNPIVOT addressed ON class_desc, use_desc, school_desc, owner_desc, muni_desc, neigh_desc, tax_desc
        INTO NAME category VALUE value)
  WHERE value IS NOT NULL GROUP BY house_number, street, category, value
), top AS (
  SELECT house_number, street, category, n_parcels, count(*) AS n_values, min(value) AS first_value
  FROM vote v WHERE n_parcels = (SELECT max(n_parcels) FROM vote w WHERE w.house_number = v.house_number
                                 AND w.street = v.street AND w.category = v.category)
  GROUP BY house_number, street, category, n_parcels
)
SELECT v.house_number, v.street, v.category, v.value, v.n_parcels, v.value = top.first_value AS chosen
FROM vote v JOIN top USING (house_number, street, category, n_parcels) WHERE n_values > 1
