SELECT concept_datatype_id, name FROM concept_datatype
