-- Calls at no assessed address, and the assessed streets that equal theirs plus one word.
WITH known AS (
  SELECT DISTINCT propertyhousenum, propertyaddress FROM assessments
), lost AS (
  SELECT *, row_number() OVER () AS id FROM normalized_calls c
  WHERE NOT EXISTS (SELECT 1 FROM known WHERE propertyhousenum = c.house_number AND propertyaddress = c.street)
), fits AS (
  SELECT id, count(*) AS n_fits, min(propertyaddress) AS fit
  FROM (SELECT *, substr(propertyaddress, length(street) + 2) AS word FROM lost JOIN known
        ON propertyhousenum = house_number AND starts_with(propertyaddress, street || ' ')) t
  WHERE regexp_full_match(word, '[^ ]+') AND street_type IN ('', word)
  GROUP BY id
)
SELECT source, call_no, house_number, street, CASE WHEN starts_with(code, '1') THEN 1 ELSE 0 END AS fire,
       coalesce(n_fits, 0) AS n_fits, CASE WHEN n_fits = 1 THEN fit END AS found_street
FROM lost LEFT JOIN fits USING (id)
