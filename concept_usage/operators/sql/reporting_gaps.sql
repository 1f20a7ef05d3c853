WITH RECURSIVE within AS (
  SELECT location_id, location_id AS below FROM location
  UNION
  SELECT w.location_id, l.location_id FROM within w JOIN location l ON l.parent_location = w.below
), visits AS (
  SELECT w.location_id, date_trunc('month', e.encounter_datetime)::DATE AS month
  FROM encounter e JOIN within w ON w.below = e.location_id
  WHERE e.encounter_id IN (SELECT encounter_id FROM obs WHERE voided = 0 UNION SELECT encounter_id FROM clinical_orders WHERE voided = 0)
), spans AS (
  SELECT location_id, MIN(month) AS first, MAX(month) AS last, COUNT(*) AS visits FROM visits GROUP BY 1
), empty AS (
  SELECT s.*, m.month::DATE AS month,
         row_number() OVER (PARTITION BY s.location_id ORDER BY m.month) AS place,
         date_diff('month', s.first, m.month::DATE) AS since
  FROM spans s, unnest(generate_series(s.first::TIMESTAMP, s.last::TIMESTAMP, INTERVAL 1 MONTH)) m(month)
  WHERE NOT EXISTS (SELECT 1 FROM visits v WHERE v.location_id = s.location_id AND v.month = m.month::DATE)
)
SELECT location_id, MIN(month) AS first_month, MAX(month) AS last_month, COUNT(*)::INTEGER AS months,
       MAX(visits)::DOUBLE / (date_diff('month', MAX(first), MAX(last)) + 1) AS visits_per_month
FROM empty GROUP BY location_id, since - place
