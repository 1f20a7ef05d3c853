SELECT concept_id, class_id, retired, date_created FROM concept c
WHERE NOT EXISTS (
  SELECT 1 FROM (
    SELECT concept_id AS id FROM obs WHERE voided = 0
    UNION SELECT value_coded FROM obs WHERE voided = 0
    UNION SELECT concept_id FROM clinical_orders WHERE voided = 0
  ) u WHERE u.id = c.concept_id
)
