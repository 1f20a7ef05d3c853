SELECT DISTINCT concept_id FROM clinical_orders WHERE voided = 0
