WITH keys AS (
    SELECT day AS dt, route, count(*) FILTER (is_perf) AS perf_rows,
           count(*) FILTER (NOT is_perf) AS delay_rows
    FROM (SELECT day, route, true AS is_perf FROM perf UNION ALL SELECT day, route, false FROM delay)
    WHERE day IS NOT NULL GROUP BY ALL
),
reported AS (SELECT dt, route, count(*) AS n FROM period_report GROUP BY ALL)
SELECT k.*,
       CASE WHEN delay_rows = 0 THEN 'no_delay_row' WHEN perf_rows = 0 THEN 'no_perf_row'
            ELSE 'multiplied' END AS issue,
       coalesce(n, 0) AS report_rows
FROM keys k LEFT JOIN reported r ON r.dt = k.dt AND r.route IS NOT DISTINCT FROM k.route
WHERE perf_rows <> 1 OR delay_rows <> 1
