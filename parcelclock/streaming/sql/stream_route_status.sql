SELECT route, min(day) AS first_dt, max(day) AS last_dt,
       last(COLUMNS('standard|attainment_pct|gap_pct') ORDER BY day, row_no),
       count(*) AS rows_seen, min(gap_pct) AS worst_gap
FROM perf_days GROUP BY route
