SELECT concept_reference_term_id, concept_source_id, code FROM concept_reference_term
