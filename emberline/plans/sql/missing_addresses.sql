SELECT p.house_number, p.street, NULL::DATE AS call_date, 0 AS fire, 0::BIGINT AS nonfire_calls, 0::BIGINT AS inspections_to_date
FROM address_profile p
WHERE NOT EXISTS (SELECT 1 FROM commercial_incidents c WHERE c.house_number = p.house_number AND c.street = p.street
                  AND c.call_date > DATE '2017-01-01' AND c.call_date <= DATE '2018-01-01')
