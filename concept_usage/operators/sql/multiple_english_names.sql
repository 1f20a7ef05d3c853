WITH used AS (
  SELECT concept_id FROM obs WHERE voided = 0
  UNION SELECT value_coded FROM obs WHERE voided = 0
  UNION SELECT concept_id FROM clinical_orders WHERE voided = 0
)
SELECT n.concept_id, COUNT(DISTINCT upper(rtrim(n.name))) AS distinct_names, COUNT(*) AS name_rows
FROM concept_name n JOIN concept c ON c.concept_id = n.concept_id
WHERE n.voided = 0 AND upper(rtrim(n.locale)) = 'EN' AND upper(rtrim(n.concept_name_type)) = 'FULLY_SPECIFIED'
  AND c.concept_id IN (SELECT concept_id FROM used WHERE concept_id IS NOT NULL)
GROUP BY n.concept_id
HAVING COUNT(*) >= 2
