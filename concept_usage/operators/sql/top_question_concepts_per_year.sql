WITH q AS (
  SELECT concept_id, CAST(year(obs_datetime) AS INTEGER) AS event_year, COUNT(*) AS n
  FROM obs WHERE voided = 0 GROUP BY 1, 2
), ranked AS (
  SELECT event_year, CAST(rank() OVER (PARTITION BY event_year ORDER BY n DESC) AS INTEGER) AS rank, concept_id, n
  FROM q WHERE event_year IS NOT NULL
)
SELECT event_year, rank, concept_id, n FROM ranked WHERE rank <= 10
