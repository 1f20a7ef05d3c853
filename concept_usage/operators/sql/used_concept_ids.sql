SELECT concept_id FROM obs WHERE voided = 0
UNION SELECT value_coded FROM obs WHERE voided = 0
UNION SELECT concept_id FROM clinical_orders WHERE voided = 0
