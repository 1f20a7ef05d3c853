SELECT obs_id, CAST(year(obs_datetime) AS INTEGER) AS event_year FROM obs
