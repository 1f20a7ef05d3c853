SELECT concept_class_id, name FROM concept_class
