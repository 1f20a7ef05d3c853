SELECT DISTINCT value_coded AS concept_id FROM obs WHERE voided = 0
