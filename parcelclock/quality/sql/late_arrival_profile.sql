WITH route_days AS (
    SELECT 'route_perf' AS source_table, min(landed_at)::DATE - day AS lag_days, count(*) AS n
    FROM perf_days GROUP BY day, route
    UNION ALL
    SELECT 'stage_delay', min(landed_at)::DATE - day, count(*) FROM delay_days GROUP BY day, route
),
ranked AS (
    SELECT *, cume_dist() OVER (PARTITION BY source_table ORDER BY lag_days) AS share FROM route_days
)
SELECT source_table, lag_days::INTEGER AS lag_days, count(*) AS route_days,
       count(*) FILTER (n > 1) AS resent_route_days, max(share) AS complete_share
FROM ranked GROUP BY ALL
