SELECT c.concept_id, cc.name AS class_name, cd.name AS datatype_name, c.retired, c.date_created
FROM concept c
JOIN concept_class cc ON cc.concept_class_id = c.class_id
JOIN concept_datatype cd ON cd.concept_datatype_id = c.datatype_id
