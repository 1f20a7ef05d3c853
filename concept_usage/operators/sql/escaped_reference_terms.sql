SELECT t.concept_reference_term_id,
       replace(replace(t.code, ',', '\,'), ':', '\:') AS code_escaped,
       replace(replace(s.name, ',', '\,'), ':', '\:') AS source_name_escaped
FROM concept_reference_term t
LEFT JOIN concept_reference_source s ON s.concept_source_id = t.concept_source_id
