SELECT concept_id, CAST(year(date_created) AS INTEGER) AS event_year, COUNT(*) AS n
FROM clinical_orders WHERE voided = 0 GROUP BY 1, 2
