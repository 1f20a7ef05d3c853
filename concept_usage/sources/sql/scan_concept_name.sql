SELECT concept_name_id, concept_id, name, locale, concept_name_type, voided FROM concept_name
