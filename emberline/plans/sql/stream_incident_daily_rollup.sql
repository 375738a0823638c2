SELECT house_number, street, call_date, count(*) AS n_calls, count(*) FILTER (WHERE fire = 0) AS nonfire_calls, max(fire) AS fire
FROM stream_incident_dedup WHERE house_number IS NOT NULL AND street IS NOT NULL GROUP BY ALL
