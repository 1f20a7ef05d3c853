WITH RECURSIVE links AS (
  SELECT DISTINCT s.concept_set AS set_id, s.concept_id AS member_id
  FROM concept_set s JOIN concept c ON c.concept_id = s.concept_set AND c.is_set = 1
), walk AS (
  SELECT set_id, member_id, 1 AS depth FROM links
  UNION
  SELECT w.set_id, l.member_id, w.depth + 1 FROM walk w JOIN links l ON l.set_id = w.member_id
  WHERE w.depth < 30
), uses AS (
  SELECT concept_id FROM obs WHERE voided = 0
  UNION ALL SELECT value_coded FROM obs WHERE voided = 0
  UNION ALL SELECT concept_id FROM clinical_orders WHERE voided = 0
), totals AS (SELECT concept_id, COUNT(*) AS n FROM uses GROUP BY 1)
SELECT w.set_id, w.member_id, MIN(w.depth)::INTEGER AS depth,
       COALESCE(ANY_VALUE(s.n), 0)::BIGINT AS set_n, COALESCE(ANY_VALUE(m.n), 0)::BIGINT AS member_n
FROM walk w
LEFT JOIN totals s ON s.concept_id = w.set_id
LEFT JOIN totals m ON m.concept_id = w.member_id
WHERE w.set_id <> w.member_id
GROUP BY 1, 2
