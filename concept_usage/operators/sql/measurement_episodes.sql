WITH steps AS (
  SELECT concept_id, person_id, obs_datetime, obs_id,
         obs_datetime IS NULL OR COALESCE(obs_datetime > LAG(obs_datetime) OVER w + INTERVAL 24 HOURS, TRUE) AS begins
  FROM obs WHERE voided = 0
  WINDOW w AS (PARTITION BY person_id, concept_id ORDER BY obs_datetime NULLS LAST, obs_id)
), numbered AS (
  SELECT *, SUM(begins::INTEGER) OVER (PARTITION BY person_id, concept_id ORDER BY obs_datetime NULLS LAST, obs_id
                                       ROWS UNBOUNDED PRECEDING) AS episode
  FROM steps
), episodes AS (
  SELECT concept_id, person_id, episode, year(MIN(obs_datetime))::INTEGER AS event_year, COUNT(*) AS n
  FROM numbered GROUP BY 1, 2, 3
)
SELECT concept_id, event_year, COUNT(*) AS episodes, SUM(n)::BIGINT AS n FROM episodes GROUP BY 1, 2
