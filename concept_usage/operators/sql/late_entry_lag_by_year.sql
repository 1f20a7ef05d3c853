WITH live AS (
    SELECT CAST(year(obs_datetime) AS INTEGER) AS event_year,
           CAST(year(date_created) AS INTEGER) AS entry_year,
           CAST(date_diff('day', CAST(obs_datetime AS DATE), CAST(date_created AS DATE)) AS INTEGER) AS lag_days
    FROM obs WHERE voided = 0
),
ranked AS (
    SELECT event_year, lag_days,
           COUNT(*) OVER (PARTITION BY event_year ORDER BY lag_days
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS reached,
           COUNT(*) OVER (PARTITION BY event_year) AS known
    FROM live WHERE lag_days IS NOT NULL
),
percentiles AS (
    SELECT event_year,
           MIN(CASE WHEN reached * 100 >= known * 50 THEN lag_days END) AS lag_days_p50,
           MIN(CASE WHEN reached * 100 >= known * 90 THEN lag_days END) AS lag_days_p90,
           MIN(CASE WHEN reached * 100 >= known * 99 THEN lag_days END) AS lag_days_p99
    FROM ranked GROUP BY event_year
),
summary AS (
    SELECT event_year,
           COUNT(*) AS live_rows,
           SUM(CASE WHEN entry_year > event_year THEN 1 ELSE 0 END) AS entered_later_year,
           SUM(CASE WHEN lag_days < 0 THEN 1 ELSE 0 END) AS entered_before_observed,
           MAX(entry_year) AS last_entry_year,
           MAX(lag_days) AS max_lag_days
    FROM live GROUP BY event_year
)
SELECT s.event_year, s.live_rows, s.entered_later_year, s.entered_before_observed, s.last_entry_year,
       s.max_lag_days, p.lag_days_p50, p.lag_days_p90, p.lag_days_p99
FROM summary s
LEFT JOIN percentiles p ON s.event_year IS NOT DISTINCT FROM p.event_year
