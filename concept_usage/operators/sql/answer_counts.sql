SELECT value_coded AS concept_id, CAST(year(obs_datetime) AS INTEGER) AS event_year, COUNT(*) AS n
FROM obs WHERE voided = 0 AND value_coded IS NOT NULL GROUP BY 1, 2
