SELECT order_id, concept_id, date_created, voided FROM clinical_orders WHERE voided = 0
