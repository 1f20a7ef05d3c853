SELECT concept_id, concept_reference_term_id FROM concept_reference_map
