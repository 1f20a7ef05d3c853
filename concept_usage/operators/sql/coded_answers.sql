SELECT obs_id, concept_id, value_coded, obs_datetime FROM obs WHERE voided = 0 AND value_coded IS NOT NULL
