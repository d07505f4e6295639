WITH recent AS (
    SELECT route, count(*) AS n, last(gap_pct ORDER BY day) AS recent_gap FROM current_perf
    WHERE day > (SELECT max(day) - 7 FROM current_perf) GROUP BY route
),
daily AS (
    SELECT route, count(*) AS n, last(gap_pct ORDER BY day) AS daily_gap FROM current_daily
    GROUP BY route
),
places AS (
    SELECT route, min(gap_bp) / 100 AS network_gap_pct,
           rank() OVER (ORDER BY min(gap_bp)) AS network_place
    FROM network WHERE route IS NOT NULL AND gap_bp IS NOT NULL GROUP BY route
)
SELECT route,
       CASE WHEN recent.n IS NULL THEN 'new' WHEN daily.n IS NULL THEN 'dropped'
            ELSE 'persisting' END AS status,
       coalesce(recent.n, 0) AS recent_days, recent_gap, daily_gap, network_gap_pct, network_place
FROM recent FULL JOIN daily USING (route) LEFT JOIN places USING (route)
