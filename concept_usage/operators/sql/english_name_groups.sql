SELECT concept_id, min(name) AS english_name, COUNT(*) AS name_rows FROM concept_name
WHERE voided = 0 AND upper(rtrim(locale)) = 'EN' AND upper(rtrim(concept_name_type)) = 'FULLY_SPECIFIED'
GROUP BY concept_id, upper(rtrim(name))
