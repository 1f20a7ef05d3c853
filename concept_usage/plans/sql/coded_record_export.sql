WITH ranked AS (
  SELECT m.concept_id, s.name AS source_name, t.code,
         row_number() OVER (PARTITION BY m.concept_id ORDER BY m.concept_map_type_id, t.concept_source_id, t.code) AS place
  FROM concept_reference_map m JOIN concept_reference_term t USING (concept_reference_term_id)
  JOIN concept_reference_source s ON s.concept_source_id = t.concept_source_id
  WHERE s.name IS NOT NULL AND trim(t.code) <> '' AND m.concept_id IN (SELECT concept_id FROM concept)
), codes AS (SELECT * FROM ranked WHERE place = 1),
records AS (
  SELECT 'obs' AS kind, obs_id AS row_id, person_id AS patient_id, obs_datetime AS event_time, concept_id, value_coded, value_numeric
  FROM obs WHERE voided = 0
  UNION ALL SELECT 'order', order_id, patient_id, date_created, concept_id, NULL, NULL FROM clinical_orders WHERE voided = 0
)
SELECT r.kind, r.row_id, r.patient_id, r.event_time, q.source_name, q.code,
       a.source_name AS answer_source_name, a.code AS answer_code, r.value_numeric::DOUBLE AS value_numeric,
       CASE WHEN q.code IS NULL THEN 'no_code' WHEN r.value_coded IS NOT NULL AND a.code IS NULL THEN 'no_answer_code' END AS problem
FROM records r LEFT JOIN codes q ON q.concept_id = r.concept_id LEFT JOIN codes a ON a.concept_id = r.value_coded
