-- The prevalence report, written directly over the nine tables (DuckDB SQL).
-- Dictionary rows join each English name row with each valid map row, so a
-- name stored twice repeats every token, and group by the name ignoring case
-- and trailing spaces.
WITH live_obs AS (
  SELECT * FROM obs WHERE voided = 0
), live_orders AS (
  SELECT * FROM clinical_orders WHERE voided = 0
), counts AS (
  SELECT 'obs_concept' AS event_type, concept_id, CAST(year(obs_datetime) AS INTEGER) AS event_year, COUNT(*) AS n
  FROM live_obs GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'obs_value', value_coded, CAST(year(obs_datetime) AS INTEGER), COUNT(*)
  FROM live_obs WHERE value_coded IS NOT NULL GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'order', concept_id, CAST(year(date_created) AS INTEGER), COUNT(*)
  FROM live_orders GROUP BY 1, 2, 3
), used AS (
  SELECT concept_id FROM live_obs
  UNION SELECT value_coded FROM live_obs
  UNION SELECT concept_id FROM live_orders
), en AS (
  SELECT concept_id, name FROM concept_name
  WHERE voided = 0 AND upper(rtrim(locale)) = 'EN' AND upper(rtrim(concept_name_type)) = 'FULLY_SPECIFIED'
), links AS (
  SELECT m.concept_id, s.name AS source_name, t.code
  FROM concept_reference_map m
  JOIN concept_reference_term t ON t.concept_reference_term_id = m.concept_reference_term_id
  JOIN concept_reference_source s ON s.concept_source_id = t.concept_source_id
  WHERE s.name IS NOT NULL AND t.code IS NOT NULL
), dict AS (
  SELECT c.concept_id,
         min(en.name) AS english_name,
         string_agg(l.source_name || ':' || l.code, ', '
                    ORDER BY upper(rtrim(l.source_name)), l.source_name, l.code) AS mappings,
         cc.name AS class_name, cd.name AS datatype_name, c.retired AS is_retired, c.date_created
  FROM concept c
  JOIN en ON en.concept_id = c.concept_id
  JOIN concept_class cc ON cc.concept_class_id = c.class_id
  JOIN concept_datatype cd ON cd.concept_datatype_id = c.datatype_id
  LEFT JOIN links l ON l.concept_id = c.concept_id
  WHERE c.concept_id IN (SELECT concept_id FROM used WHERE concept_id IS NOT NULL)
  GROUP BY c.concept_id, upper(rtrim(en.name)), cc.name, cd.name, c.retired, c.date_created
)
SELECT concept_id, 'concept' AS event_type, english_name, mappings, class_name, datatype_name,
       is_retired, date_created, CAST(NULL AS INTEGER) AS event_year, CAST(NULL AS BIGINT) AS n
FROM dict
UNION ALL
SELECT concept_id, event_type, NULL, NULL, NULL, NULL, NULL, NULL, event_year, n
FROM counts
