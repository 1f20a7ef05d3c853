WITH uses AS (
  SELECT 'obs_concept' AS event_type, concept_id, CAST(year(obs_datetime) AS INTEGER) AS event_year
  FROM obs WHERE voided = 0
  UNION ALL
  SELECT 'obs_value', value_coded, CAST(year(obs_datetime) AS INTEGER)
  FROM obs WHERE voided = 0 AND value_coded IS NOT NULL
  UNION ALL
  SELECT 'order', concept_id, CAST(year(date_created) AS INTEGER)
  FROM clinical_orders WHERE voided = 0
),
codes AS (
  SELECT DISTINCT m.concept_id, s.concept_source_id, s.name AS source_name, t.code
  FROM concept_reference_map m
  JOIN concept_reference_term t ON t.concept_reference_term_id = m.concept_reference_term_id
  JOIN concept_reference_source s ON s.concept_source_id = t.concept_source_id
  WHERE s.name IS NOT NULL AND t.code IS NOT NULL AND m.concept_id IN (SELECT concept_id FROM concept)
)
SELECT k.concept_source_id, k.source_name, k.code, u.event_type, u.event_year,
       COUNT(DISTINCT u.concept_id) AS concepts, COUNT(*) AS n
FROM uses u
LEFT JOIN codes k ON k.concept_id = u.concept_id
GROUP BY 1, 2, 3, 4, 5
