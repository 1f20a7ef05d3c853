WITH uses AS (
  SELECT 'obs_concept' AS event_type, concept_id, year(obs_datetime)::INTEGER AS event_year, person_id AS patient FROM obs WHERE voided = 0
  UNION ALL SELECT 'obs_value', value_coded, year(obs_datetime)::INTEGER, person_id FROM obs WHERE voided = 0 AND value_coded IS NOT NULL
  UNION ALL SELECT 'order', concept_id, year(date_created)::INTEGER, patient_id FROM clinical_orders WHERE voided = 0
), classed AS (
  SELECT u.*, c.class_id, dense_rank() OVER (ORDER BY event_type, u.concept_id, event_year) AS g1
  FROM uses u LEFT JOIN concept c ON c.concept_id = u.concept_id
), y AS (
  SELECT 'year' AS level, g1, event_type, concept_id, event_year, COUNT(DISTINCT patient) AS patients, COUNT(*) AS n
  FROM classed GROUP BY ALL
), left1 AS (
  SELECT *, dense_rank() OVER (ORDER BY event_type, concept_id) AS g2 FROM classed WHERE g1 IN (SELECT g1 FROM y WHERE patients < 10)
), c AS (
  SELECT g2, event_type, concept_id, COUNT(DISTINCT patient) AS patients, COUNT(*) AS n FROM left1 GROUP BY ALL
), left2 AS (
  SELECT *, dense_rank() OVER (ORDER BY event_type, class_id) AS g3 FROM left1 WHERE g2 IN (SELECT g2 FROM c WHERE patients < 10)
), k AS (
  SELECT g3, event_type, class_id, COUNT(DISTINCT patient) AS patients, COUNT(*) AS n FROM left2 GROUP BY ALL
), r AS (
  SELECT event_type, COUNT(DISTINCT patient) AS patients, COUNT(*) AS n
  FROM left2 WHERE g3 IN (SELECT g3 FROM k WHERE patients < 10) GROUP BY ALL
)
SELECT level, event_type, concept_id, NULL::BIGINT AS class_id, event_year, patients, n FROM y WHERE patients >= 10
UNION ALL SELECT 'concept', event_type, concept_id, NULL, NULL, patients, n FROM c WHERE patients >= 10
UNION ALL SELECT 'class', event_type, NULL, class_id, NULL, patients, n FROM k WHERE patients >= 10
UNION ALL SELECT 'rest', event_type, NULL, NULL, NULL, patients, n FROM r WHERE patients >= 10
