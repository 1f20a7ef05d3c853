SELECT DISTINCT concept_id FROM obs WHERE voided = 0
