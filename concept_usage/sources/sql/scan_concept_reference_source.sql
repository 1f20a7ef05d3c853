SELECT concept_source_id, name FROM concept_reference_source
