WITH RECURSIVE codes AS (
  SELECT DISTINCT m.concept_id, t.concept_source_id, t.code
  FROM concept_reference_map m JOIN concept_reference_term t USING (concept_reference_term_id)
  JOIN concept_reference_source s ON s.concept_source_id = t.concept_source_id
  WHERE m.concept_map_type_id = 1 AND s.name IS NOT NULL AND trim(t.code) <> ''
    AND m.concept_id IN (SELECT concept_id FROM concept)
), links AS (
  SELECT DISTINCT a.concept_id AS a, b.concept_id AS b FROM codes a JOIN codes b USING (concept_source_id, code)
), reached AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
), groups AS (
  SELECT a AS concept_id, MIN(b) AS group_id, COUNT(*) AS concepts FROM reached GROUP BY a
), uses AS (
  SELECT concept_id FROM obs WHERE voided = 0
  UNION ALL SELECT value_coded FROM obs WHERE voided = 0
  UNION ALL SELECT concept_id FROM clinical_orders WHERE voided = 0
), used AS (
  SELECT g.*, COALESCE(u.n, 0) AS n
  FROM groups g LEFT JOIN (SELECT concept_id, COUNT(*) AS n FROM uses GROUP BY 1) u USING (concept_id)
)
SELECT concept_id, group_id, concepts, n, (SUM(n) OVER (PARTITION BY group_id))::BIGINT AS group_n
FROM used WHERE concepts > 1
