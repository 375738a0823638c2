-- Visits whose year is over, the violations they cite, and whether a fire followed within 12 months.
WITH visits AS (
  SELECT house_number, street, inspection_date, list_distinct(flatten(list(string_split(violation, ' :: ')))) AS cited
  FROM commercial_inspections WHERE inspection_date <= DATE '2017-01-01' GROUP BY ALL
), followed AS (
  SELECT cited, EXISTS (SELECT 1 FROM commercial_incidents c
    WHERE c.fire = 1 AND c.house_number = v.house_number AND c.street = v.street
      AND c.call_date > v.inspection_date AND c.call_date <= v.inspection_date + INTERVAL 12 MONTH) AS burned
  FROM visits v
), named AS (
  SELECT DISTINCT unnest(cited) AS violation FROM followed
)
SELECT violation, count(*) FILTER (WHERE list_contains(cited, violation)) AS n_visits,
       count(*) FILTER (WHERE burned AND list_contains(cited, violation)) AS n_burned,
       avg(burned::INTEGER) FILTER (WHERE list_contains(cited, violation)) AS fire_rate,
       avg(burned::INTEGER) FILTER (WHERE NOT list_contains(cited, violation)) AS other_rate
FROM named, followed GROUP BY violation
