SELECT event_type, COUNT(*) AS report_rows, CAST(sum(n) AS BIGINT) AS total_n,
       COUNT(*) FILTER (WHERE event_type = 'concept' AND mappings IS NULL) AS null_mappings
FROM ({{concept_prevalence_report}})
GROUP BY event_type
