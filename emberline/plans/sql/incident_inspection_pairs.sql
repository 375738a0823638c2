SELECT c.house_number, c.street, c.call_date, c.code, c.fire, i.parcel, i.inspection_date, i.inspection_result, i.violation
FROM (SELECT * FROM commercial_incidents WHERE (house_number, street) IN (SELECT (house_number, street) FROM address_profile)) c
LEFT JOIN commercial_inspections i
  ON i.house_number = c.house_number AND i.street = c.street AND i.year = year(c.call_date) AND i.inspection_date <= c.call_date
