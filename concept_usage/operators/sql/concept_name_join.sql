SELECT n.concept_name_id, c.concept_id, n.name, c.class_id, c.datatype_id, c.retired, c.date_created
FROM concept c JOIN concept_name n ON n.concept_id = c.concept_id
WHERE n.voided = 0 AND upper(rtrim(n.locale)) = 'EN' AND upper(rtrim(n.concept_name_type)) = 'FULLY_SPECIFIED'
