WITH usable AS (
  SELECT t.* FROM concept_reference_term t JOIN concept_reference_source s USING (concept_source_id)
  WHERE t.code IS NOT NULL AND s.name IS NOT NULL
), links AS (
  SELECT DISTINCT m.concept_id, m.concept_reference_term_id FROM concept_reference_map m
  JOIN usable USING (concept_reference_term_id) WHERE m.concept_id IN (SELECT concept_id FROM concept)
), used AS (
  SELECT concept_id FROM obs WHERE voided = 0
  UNION SELECT value_coded FROM obs WHERE voided = 0
  UNION SELECT concept_id FROM clinical_orders WHERE voided = 0
), named AS (
  SELECT concept_id, list_sort(list_distinct(regexp_extract_all(lower(name), '[\p{L}\p{M}\p{Nd}]+'))) AS words
  FROM concept_name
  WHERE voided = 0 AND upper(rtrim(locale)) = 'EN' AND upper(rtrim(concept_name_type)) = 'FULLY_SPECIFIED'
    AND concept_id IN (SELECT concept_id FROM concept)
), wanted AS (
  SELECT * FROM named
  WHERE len(words) > 0 AND concept_id IN (SELECT concept_id FROM used) AND concept_id NOT IN (SELECT concept_id FROM links)
), found AS (
  SELECT w.concept_id, u.concept_reference_term_id, NULL AS other_id, TRUE AS same_name
  FROM wanted w JOIN usable u
    ON w.words = list_sort(list_distinct(regexp_extract_all(lower(u.name), '[\p{L}\p{M}\p{Nd}]+')))
  UNION ALL
  SELECT w.concept_id, l.concept_reference_term_id, o.concept_id, FALSE
  FROM wanted w JOIN named o ON o.words = w.words JOIN links l ON l.concept_id = o.concept_id
)
SELECT f.concept_id, f.concept_reference_term_id, u.concept_source_id, u.code,
       bool_or(same_name) AS same_term_name, COUNT(DISTINCT other_id) AS concepts
FROM found f JOIN usable u USING (concept_reference_term_id)
GROUP BY ALL
