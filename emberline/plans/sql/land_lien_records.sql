SELECT r.pin, r.block_lot, r.filing_date, r.tax_year, r.dtd, r.lien_description, r.municipality,
       r.ward, r.last_docket_entry, r.amount, r.satisfied, r.assignee
FROM (SELECT unnest(result.records) AS r FROM lien_pages) t
WHERE r.tax_year > 2008
