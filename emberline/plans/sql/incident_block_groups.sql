SELECT DISTINCT g.tract, g.block_group, c.call_date, year(c.call_date)::INTEGER AS year, c.code, c.fire
FROM clean_incidents c
JOIN address_parcel_crosswalk a ON a.house_number = c.house_number AND a.street = c.street
JOIN parcel_crosswalk g ON g.pin = a.parid
