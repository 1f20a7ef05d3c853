WITH used AS (
  SELECT concept_id FROM concept WHERE concept_id IN (
    SELECT concept_id FROM obs WHERE voided = 0
    UNION SELECT value_coded FROM obs WHERE voided = 0
    UNION SELECT concept_id FROM clinical_orders WHERE voided = 0)
), mapped AS (
  SELECT t.concept_source_id, COUNT(DISTINCT m.concept_id) AS mapped_concepts
  FROM concept_reference_map m
  JOIN concept_reference_term t ON t.concept_reference_term_id = m.concept_reference_term_id
  JOIN concept_reference_source s ON s.concept_source_id = t.concept_source_id
  WHERE s.name IS NOT NULL AND t.code IS NOT NULL AND m.concept_id IN (SELECT concept_id FROM used)
  GROUP BY 1
), total AS (SELECT COUNT(*) AS n FROM used)
SELECT s.concept_source_id, s.name AS source_name, coalesce(mp.mapped_concepts, 0) AS mapped_concepts,
       CASE WHEN total.n > 0 THEN coalesce(mp.mapped_concepts, 0) / total.n ELSE 0.0 END AS share
FROM concept_reference_source s
LEFT JOIN mapped mp ON mp.concept_source_id = s.concept_source_id
CROSS JOIN total
