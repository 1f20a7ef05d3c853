WITH uses AS (
  SELECT 'obs_concept' AS event_type, concept_id, CAST(year(obs_datetime) AS INTEGER) AS event_year
  FROM obs WHERE voided = 0
  UNION ALL
  SELECT 'obs_value', value_coded, CAST(year(obs_datetime) AS INTEGER)
  FROM obs WHERE voided = 0 AND value_coded IS NOT NULL
  UNION ALL
  SELECT 'order', concept_id, CAST(year(date_created) AS INTEGER)
  FROM clinical_orders WHERE voided = 0
)
SELECT c.concept_id,
       COUNT(*) FILTER (WHERE u.event_type = 'obs_concept') AS question_n,
       COUNT(*) FILTER (WHERE u.event_type = 'obs_value') AS answer_n,
       COUNT(*) FILTER (WHERE u.event_type = 'order') AS order_n,
       max(u.event_year) AS last_year
FROM concept c JOIN uses u ON u.concept_id = c.concept_id
WHERE c.retired = 1
GROUP BY c.concept_id
