SELECT DISTINCT pin, CASE WHEN filing_date ~ '^\d{4}-\d{2}-\d{2}$' THEN try_strptime(filing_date, '%Y-%m-%d')::DATE END AS filing_date,
       tax_year, make_date(tax_year, 12, 31) AS period_end, lien_description, amount, satisfied
FROM land_lien_records
WHERE municipality = 'Riverton' AND pin IS NOT NULL AND tax_year IS NOT NULL AND lien_description IS NOT NULL
  AND amount IS NOT NULL AND satisfied IS NOT NULL
  AND pin IN (SELECT parid FROM address_parcel_crosswalk)
