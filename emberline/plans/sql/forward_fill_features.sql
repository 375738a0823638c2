SELECT house_number, street,
  last_value(lot_area IGNORE NULLS) OVER w AS lot_area, last_value(sale_price IGNORE NULLS) OVER w AS sale_price,
  last_value(land_value IGNORE NULLS) OVER w AS land_value, last_value(building_value IGNORE NULLS) OVER w AS building_value
FROM address_profile
WINDOW w AS (ORDER BY house_number, street ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
