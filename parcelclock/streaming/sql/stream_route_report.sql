SELECT day AS dt, route, attainment_pct, gap_pct, d.row_no IS NOT NULL AS matched, missed_qty,
       stage_total, dominant_stage,
       if(dominant_stage IS NULL, NULL, list_max(qtys) / nullif(stage_total, 0)) AS dominant_share
FROM current_perf LEFT JOIN current_delay d USING (day, route)
