SELECT source_table, coalesce(date_form, if(dt IS NULL, 'missing', 'unreadable')) AS date_form,
       count(*) AS row_count, count(DISTINCT dt) AS distinct_texts,
       min(day) AS first_dt, max(day) AS last_dt
FROM (
    SELECT 'route_perf' AS source_table, dt FROM route_perf
    UNION ALL SELECT 'stage_delay', dt FROM stage_delay
    UNION ALL SELECT 'route_perf_daily', dt FROM route_perf_daily
    UNION ALL SELECT 'stage_delay_daily', dt FROM stage_delay_daily
    UNION ALL SELECT 'action_plan', dt FROM action_plan
) LEFT JOIN readable USING (dt)
GROUP BY 1, 2
