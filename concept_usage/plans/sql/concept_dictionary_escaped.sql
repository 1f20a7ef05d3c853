SELECT * FROM ({{concept_prevalence_report_escaped}}) WHERE event_type = 'concept'
