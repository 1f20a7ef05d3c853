SELECT concept_name_id, concept_id, name FROM concept_name
WHERE voided = 0 AND upper(rtrim(locale)) = 'EN' AND upper(rtrim(concept_name_type)) = 'FULLY_SPECIFIED'
