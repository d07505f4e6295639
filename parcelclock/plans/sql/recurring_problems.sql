WITH reports AS (
    SELECT *, min(due_dt) OVER (PARTITION BY route, stage) AS first_due,
           day - lag(day) OVER (PARTITION BY route, stage ORDER BY day) AS pause
    FROM plan WHERE day IS NOT NULL AND route IS NOT NULL AND stage IS NOT NULL
)
SELECT route, stage, count(DISTINCT day) AS report_dates, min(day) AS first_dt, max(day) AS last_dt,
       max(pause)::INTEGER AS longest_pause_days, min(due_dt) AS first_due_dt,
       count(DISTINCT day) FILTER (day > first_due) AS dates_after_due
FROM reports GROUP BY route, stage HAVING report_dates >= 2
