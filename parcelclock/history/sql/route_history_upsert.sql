SELECT day AS dt, origin_city, dest_city, route, standard, attainment_pct, gap_pct, impact_qty,
       'kept' AS merge_result
FROM current_perf ANTI JOIN current_daily USING (day, route)
UNION ALL
SELECT day, n.origin_city, n.dest_city, route, n.standard, n.attainment_pct, n.gap_pct, n.impact_qty,
       CASE WHEN o.row_no IS NULL THEN 'inserted'
            WHEN (n.origin_city, n.dest_city, n.standard, n.attainment_pct, n.gap_pct, n.impact_qty)
                 IS NOT DISTINCT FROM
                 (o.origin_city, o.dest_city, o.standard, o.attainment_pct, o.gap_pct, o.impact_qty)
            THEN 'unchanged' ELSE 'updated' END
FROM current_daily n LEFT JOIN current_perf o USING (day, route)
