WITH RECURSIVE links AS (
  SELECT DISTINCT s.concept_set AS set_id, s.concept_id AS member_id
  FROM concept_set s JOIN concept c ON c.concept_id = s.concept_set AND c.is_set = 1
), walk AS (
  SELECT set_id, member_id, 1 AS depth FROM links
  UNION
  SELECT w.set_id, l.member_id, w.depth + 1 FROM walk w JOIN links l ON l.set_id = w.member_id WHERE w.depth < 30
), answers AS (
  SELECT set_id AS concept_id, member_id AS question FROM walk
  UNION SELECT concept_id, concept_id FROM clinical_orders WHERE concept_id IS NOT NULL
), waits AS (
  SELECT o.order_id, ANY_VALUE(o.concept_id) AS concept_id, ANY_VALUE(year(o.date_created))::INTEGER AS event_year,
         MIN(epoch_us(r.obs_datetime) - epoch_us(o.date_activated)) AS wait
  FROM clinical_orders o
  LEFT JOIN answers a ON a.concept_id = o.concept_id
  LEFT JOIN obs r ON r.person_id = o.patient_id AND r.concept_id = a.question AND r.voided = 0
                 AND r.obs_datetime >= o.date_activated
  WHERE o.voided = 0
  GROUP BY o.order_id
)
SELECT concept_id, event_year, COUNT(*) AS n, COUNT(wait) AS n_with_result, MEDIAN(wait) / 86400000000.0 AS median_days
FROM waits GROUP BY 1, 2
