SELECT 'obs' AS table_name, obs_id AS row_id, LAG(obs_id) OVER w AS previous_row_id,
       (epoch_us(date_created) - epoch_us(LAG(date_created) OVER w)) / 1000000.0 AS seconds_after, voided
FROM obs
WINDOW w AS (
    PARTITION BY person_id, encounter_id, concept_id, value_coded, value_numeric, value_text, obs_datetime, voided
    ORDER BY date_created ASC NULLS FIRST, obs_id ASC
)
QUALIFY ROW_NUMBER() OVER w > 1
UNION ALL
SELECT 'clinical_orders', order_id, LAG(order_id) OVER w,
       (epoch_us(date_created) - epoch_us(LAG(date_created) OVER w)) / 1000000.0, voided
FROM clinical_orders
WINDOW w AS (
    PARTITION BY patient_id, encounter_id, concept_id, instructions, date_activated, voided
    ORDER BY date_created ASC NULLS FIRST, order_id ASC
)
QUALIFY ROW_NUMBER() OVER w > 1
