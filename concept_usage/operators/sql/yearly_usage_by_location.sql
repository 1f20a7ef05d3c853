WITH RECURSIVE within AS (
  SELECT location_id, location_id AS below, 0 AS depth FROM location
  UNION
  SELECT w.location_id, l.location_id, w.depth + 1 FROM within w JOIN location l ON l.parent_location = w.below
  WHERE w.depth < 30
), places AS (SELECT DISTINCT location_id, below FROM within),
uses AS (
  SELECT 'obs_concept' AS event_type, concept_id, year(obs_datetime)::INTEGER AS event_year, encounter_id FROM obs WHERE voided = 0
  UNION ALL SELECT 'obs_value', value_coded, year(obs_datetime)::INTEGER, encounter_id FROM obs WHERE voided = 0 AND value_coded IS NOT NULL
  UNION ALL SELECT 'order', concept_id, year(date_created)::INTEGER, encounter_id FROM clinical_orders WHERE voided = 0
), placed AS (
  SELECT u.event_type, u.concept_id, u.event_year, l.location_id AS place, COUNT(*) AS n
  FROM uses u LEFT JOIN encounter e ON e.encounter_id = u.encounter_id LEFT JOIN location l ON l.location_id = e.location_id
  GROUP BY ALL
)
SELECT l.location_id, l.name AS location_name, p.event_type, p.concept_id, p.event_year,
       SUM(CASE WHEN l.location_id = p.place THEN n ELSE 0 END)::BIGINT AS n_own, SUM(n)::BIGINT AS n
FROM placed p JOIN places w ON w.below = p.place JOIN location l ON l.location_id = w.location_id
GROUP BY ALL
UNION ALL
SELECT NULL, NULL, event_type, concept_id, event_year, n, n FROM placed WHERE place IS NULL
