WITH used AS (
  SELECT concept_id FROM concept WHERE concept_id IN (
    SELECT concept_id FROM obs WHERE voided = 0
    UNION SELECT value_coded FROM obs WHERE voided = 0
    UNION SELECT concept_id FROM clinical_orders WHERE voided = 0)
), valid AS (
  SELECT DISTINCT m.concept_id
  FROM concept_reference_map m
  JOIN concept_reference_term t ON t.concept_reference_term_id = m.concept_reference_term_id
  JOIN concept_reference_source s ON s.concept_source_id = t.concept_source_id
  WHERE s.name IS NOT NULL AND t.code IS NOT NULL
)
SELECT u.concept_id, (SELECT COUNT(*) FROM concept_reference_map m WHERE m.concept_id = u.concept_id) AS map_rows
FROM used u WHERE u.concept_id NOT IN (SELECT concept_id FROM valid)
