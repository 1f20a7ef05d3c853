SELECT concept_id, class_id, datatype_id, retired, date_created FROM concept
