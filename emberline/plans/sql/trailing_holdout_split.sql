SELECT house_number, street, call_date, CASE WHEN call_date <= DATE '2017-01-01' THEN 'train' ELSE 'test' END AS split,
       DATE '2017-01-01' AS cutoff
FROM address_incident_days WHERE call_date IS NOT NULL
