WITH uses AS (
  SELECT concept_id FROM obs WHERE voided = 0
  UNION ALL SELECT value_coded FROM obs WHERE voided = 0
  UNION ALL SELECT concept_id FROM clinical_orders WHERE voided = 0
), totals AS (SELECT concept_id, COUNT(*) AS n FROM uses GROUP BY 1
), named AS (
  SELECT DISTINCT concept_id, lower(rtrim(name)) AS name FROM concept_name
  WHERE voided = 0 AND upper(rtrim(locale)) = 'EN' AND upper(rtrim(concept_name_type)) = 'FULLY_SPECIFIED'
    AND concept_id IN (SELECT concept_id FROM concept)
), names AS (
  SELECT name, COALESCE(SUM(n), 0)::BIGINT AS n, regexp_replace(name, '[^0-9]', '', 'g') AS digits
  FROM named LEFT JOIN totals USING (concept_id) WHERE length(name) >= 5 GROUP BY name
)
SELECT a.name AS name_a, b.name AS name_b, a.n AS n_a, b.n AS n_b
FROM names a JOIN names b ON a.digits = b.digits AND a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1
WHERE damerau_levenshtein(a.name, b.name) = 1
