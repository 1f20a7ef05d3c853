SELECT o.concept_id, d.name AS datatype_name, COUNT(*) AS n,
       COUNT(o.value_coded) AS n_coded, COUNT(o.value_numeric) AS n_numeric, COUNT(o.value_text) AS n_text,
       COUNT(*) FILTER (WHERE COALESCE(CAST(o.value_coded AS VARCHAR), CAST(o.value_numeric AS VARCHAR), o.value_text) IS NULL) AS n_empty,
       COUNT(*) FILTER (WHERE CASE upper(rtrim(d.name))
           WHEN 'CODED' THEN o.value_numeric IS NOT NULL OR o.value_text IS NOT NULL
           WHEN 'NUMERIC' THEN o.value_coded IS NOT NULL OR o.value_text IS NOT NULL
           WHEN 'TEXT' THEN o.value_coded IS NOT NULL OR o.value_numeric IS NOT NULL
           ELSE FALSE END) AS n_conflicting
FROM obs o
LEFT JOIN concept c ON c.concept_id = o.concept_id
LEFT JOIN concept_datatype d ON d.concept_datatype_id = c.datatype_id
WHERE o.voided = 0
GROUP BY 1, 2
