WITH counts AS (
  SELECT 'obs_concept' AS event_type, concept_id, CAST(year(obs_datetime) AS INTEGER) AS event_year, COUNT(*) AS n
  FROM obs WHERE voided = 0 GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'obs_value', value_coded, CAST(year(obs_datetime) AS INTEGER), COUNT(*)
  FROM obs WHERE voided = 0 AND value_coded IS NOT NULL GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'order', concept_id, CAST(year(date_created) AS INTEGER), COUNT(*)
  FROM clinical_orders WHERE voided = 0 GROUP BY 1, 2, 3
)
SELECT event_type, concept_id, CAST(sum(n) AS BIGINT) AS total_n, min(event_year) AS first_year,
       max(event_year) AS last_year, CAST(count(DISTINCT event_year) AS INTEGER) AS years_used
FROM counts GROUP BY 1, 2
