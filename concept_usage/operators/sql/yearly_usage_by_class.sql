WITH uses AS (
  SELECT 'obs_concept' AS event_type, concept_id, CAST(year(obs_datetime) AS INTEGER) AS event_year
  FROM obs WHERE voided = 0
  UNION ALL
  SELECT 'obs_value', value_coded, CAST(year(obs_datetime) AS INTEGER)
  FROM obs WHERE voided = 0 AND value_coded IS NOT NULL
  UNION ALL
  SELECT 'order', concept_id, CAST(year(date_created) AS INTEGER)
  FROM clinical_orders WHERE voided = 0
)
SELECT c.class_id, cc.name AS class_name, u.event_type, u.event_year,
       COUNT(*) AS n, COUNT(DISTINCT u.concept_id) AS concepts
FROM uses u
LEFT JOIN concept c ON c.concept_id = u.concept_id
LEFT JOIN concept_class cc ON cc.concept_class_id = c.class_id
GROUP BY 1, 2, 3, 4
