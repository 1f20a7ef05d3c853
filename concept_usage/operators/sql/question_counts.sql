SELECT concept_id, CAST(year(obs_datetime) AS INTEGER) AS event_year, COUNT(*) AS n
FROM obs WHERE voided = 0 GROUP BY 1, 2
