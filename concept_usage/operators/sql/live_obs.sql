SELECT obs_id, concept_id, value_coded, obs_datetime, voided FROM obs WHERE voided = 0
