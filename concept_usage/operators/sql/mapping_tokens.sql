SELECT m.concept_id, m.concept_reference_term_id, s.name || ':' || t.code AS token
FROM concept_reference_map m
LEFT JOIN concept_reference_term t ON t.concept_reference_term_id = m.concept_reference_term_id
LEFT JOIN concept_reference_source s ON s.concept_source_id = t.concept_source_id
