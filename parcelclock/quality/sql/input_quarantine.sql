WITH inputs AS (
    SELECT 'route_perf' AS source_table, row_no, src_file, dt, day, route, impact_qty < 0 AS negative,
           attainment_pct < 0 OR attainment_pct > 100 AS bad_rate, false AS no_figures
    FROM perf
    UNION ALL
    SELECT 'stage_delay', row_no, src_file, dt, day, route, missed_qty < 0 OR list_min(qtys) < 0,
           false, list_count(qtys) = 0
    FROM delay
)
SELECT source_table, row_no, src_file,
       list_sort(list_distinct([
           CASE WHEN dt IS NULL THEN 'missing_date' WHEN day IS NULL THEN 'unreadable_date' END,
           CASE WHEN coalesce(route, '') = '' THEN 'missing_route' END,
           CASE WHEN route LIKE ' %' OR route LIKE '% ' THEN 'padded_route' END,
           CASE WHEN negative THEN 'negative_count' END,
           CASE WHEN bad_rate THEN 'rate_out_of_range' END,
           CASE WHEN no_figures THEN 'no_stage_figures' END
       ])) AS reasons
FROM inputs WHERE len(reasons) > 0
