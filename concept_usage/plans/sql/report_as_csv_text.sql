-- The prevalence report as the text of its CSV fields: NULL as '', integers in
-- decimal, timestamps with microseconds only when they are non-zero.
SELECT coalesce(CAST(concept_id AS VARCHAR), '') AS concept_id,
       coalesce(event_type, '') AS event_type,
       coalesce(english_name, '') AS english_name,
       coalesce(mappings, '') AS mappings,
       coalesce(class_name, '') AS class_name,
       coalesce(datatype_name, '') AS datatype_name,
       coalesce(CAST(is_retired AS VARCHAR), '') AS is_retired,
       coalesce(CASE WHEN microsecond(date_created) % 1000000 = 0
                     THEN strftime(date_created, '%Y-%m-%d %H:%M:%S')
                     ELSE strftime(date_created, '%Y-%m-%d %H:%M:%S.%f') END, '') AS date_created,
       coalesce(CAST(event_year AS VARCHAR), '') AS event_year,
       coalesce(CAST(n AS VARCHAR), '') AS n
FROM ({{concept_prevalence_report}})
