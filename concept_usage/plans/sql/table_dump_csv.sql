SELECT 'obs' AS table_name, COUNT(*) AS rows FROM obs
UNION ALL SELECT 'clinical_orders', COUNT(*) FROM clinical_orders
UNION ALL SELECT 'concept', COUNT(*) FROM concept
UNION ALL SELECT 'concept_name', COUNT(*) FROM concept_name
UNION ALL SELECT 'concept_class', COUNT(*) FROM concept_class
UNION ALL SELECT 'concept_datatype', COUNT(*) FROM concept_datatype
UNION ALL SELECT 'concept_reference_map', COUNT(*) FROM concept_reference_map
UNION ALL SELECT 'concept_reference_term', COUNT(*) FROM concept_reference_term
UNION ALL SELECT 'concept_reference_source', COUNT(*) FROM concept_reference_source
