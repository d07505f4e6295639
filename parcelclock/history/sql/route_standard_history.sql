WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY route ORDER BY day)
              - row_number() OVER (PARTITION BY route, standard ORDER BY day) AS run
    FROM current_perf WHERE standard IS NOT NULL
)
SELECT route, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY route ORDER BY min(day)) AS valid_to,
       standard, count(*) AS days_seen
FROM runs GROUP BY route, standard, run
