SELECT * FROM ({{concept_prevalence_report}}) WHERE event_type = 'concept'
