WITH placed AS (
  SELECT g.tract, g.block_group, l.* FROM clean_liens l JOIN parcel_crosswalk g ON g.pin = l.pin
), types AS (
  SELECT tract, block_group, tax_year, map(list(lien_description ORDER BY lien_description), list(n ORDER BY lien_description)) AS by_type
  FROM (SELECT tract, block_group, tax_year, lien_description, count(*) AS n FROM placed GROUP BY ALL) t GROUP BY ALL
)
SELECT tract, block_group, tax_year, sum(amount) AS amount, count(*) FILTER (WHERE satisfied) AS satisfied,
       count(*) AS n_liens, any_value(by_type) AS by_type
FROM placed JOIN types USING (tract, block_group, tax_year) GROUP BY tract, block_group, tax_year
