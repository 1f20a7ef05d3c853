WITH en AS (
  SELECT concept_id, name FROM concept_name
  WHERE voided = 0 AND upper(rtrim(locale)) = 'EN' AND upper(rtrim(concept_name_type)) = 'FULLY_SPECIFIED'
), links AS (
  SELECT m.concept_id, s.name AS source_name, t.code
  FROM concept_reference_map m
  JOIN concept_reference_term t ON t.concept_reference_term_id = m.concept_reference_term_id
  JOIN concept_reference_source s ON s.concept_source_id = t.concept_source_id
  WHERE s.name IS NOT NULL AND t.code IS NOT NULL
)
SELECT c.concept_id, min(en.name) AS english_name,
       string_agg(l.source_name || ':' || l.code, ', '
                  ORDER BY upper(rtrim(l.source_name)), l.source_name, l.code) AS mappings
FROM concept c
JOIN en ON en.concept_id = c.concept_id
JOIN concept_class cc ON cc.concept_class_id = c.class_id
JOIN concept_datatype cd ON cd.concept_datatype_id = c.datatype_id
LEFT JOIN links l ON l.concept_id = c.concept_id
GROUP BY c.concept_id, upper(rtrim(en.name))
