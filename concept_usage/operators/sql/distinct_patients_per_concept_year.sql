WITH roles AS (
    SELECT 'obs_concept' AS event_type, concept_id, CAST(year(obs_datetime) AS INTEGER) AS event_year,
           person_id AS patient_id
    FROM obs WHERE voided = 0
    UNION ALL
    SELECT 'obs_value', value_coded, CAST(year(obs_datetime) AS INTEGER), person_id
    FROM obs WHERE voided = 0 AND value_coded IS NOT NULL
    UNION ALL
    SELECT 'order', concept_id, CAST(year(date_created) AS INTEGER), patient_id
    FROM clinical_orders WHERE voided = 0
)
SELECT event_type, concept_id, event_year, COUNT(*) AS n, COUNT(DISTINCT patient_id) AS patients
FROM roles
GROUP BY 1, 2, 3
