SELECT c.concept_id, m.concept_reference_term_id, t.code, t.concept_source_id, s.name AS source_name
FROM concept c
LEFT JOIN concept_reference_map m ON m.concept_id = c.concept_id
LEFT JOIN concept_reference_term t ON t.concept_reference_term_id = m.concept_reference_term_id
LEFT JOIN concept_reference_source s ON s.concept_source_id = t.concept_source_id
