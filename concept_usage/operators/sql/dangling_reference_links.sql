SELECT m.concept_id, m.concept_reference_term_id,
       CASE WHEN c.concept_id IS NULL THEN 'missing_concept'
            WHEN t.concept_reference_term_id IS NULL THEN 'missing_term'
            WHEN s.concept_source_id IS NULL THEN 'missing_source' END AS problem
FROM concept_reference_map m
LEFT JOIN concept c ON c.concept_id = m.concept_id
LEFT JOIN concept_reference_term t ON t.concept_reference_term_id = m.concept_reference_term_id
LEFT JOIN concept_reference_source s ON s.concept_source_id = t.concept_source_id
WHERE c.concept_id IS NULL OR t.concept_reference_term_id IS NULL OR s.concept_source_id IS NULL
