WITH used AS (
  SELECT concept_id FROM obs WHERE voided = 0
  UNION SELECT value_coded FROM obs WHERE voided = 0
  UNION SELECT concept_id FROM clinical_orders WHERE voided = 0
), named AS (
  SELECT DISTINCT concept_id FROM concept_name
  WHERE voided = 0 AND upper(rtrim(locale)) = 'EN' AND upper(rtrim(concept_name_type)) = 'FULLY_SPECIFIED'
), judged AS (
  SELECT u.concept_id,
         CASE WHEN c.concept_id IS NULL THEN 'unknown_concept'
              WHEN cc.concept_class_id IS NULL THEN 'no_class'
              WHEN cd.concept_datatype_id IS NULL THEN 'no_datatype'
              WHEN nm.concept_id IS NULL THEN 'no_english_name' END AS reason
  FROM used u
  LEFT JOIN concept c ON c.concept_id = u.concept_id
  LEFT JOIN concept_class cc ON cc.concept_class_id = c.class_id
  LEFT JOIN concept_datatype cd ON cd.concept_datatype_id = c.datatype_id
  LEFT JOIN named nm ON nm.concept_id = u.concept_id
  WHERE u.concept_id IS NOT NULL
)
SELECT concept_id, reason FROM judged WHERE reason IS NOT NULL
