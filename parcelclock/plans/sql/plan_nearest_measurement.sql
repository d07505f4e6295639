SELECT p.row_no, p.route, p.day AS dt, m.day AS nearest_dt, (m.day - p.day)::INTEGER AS offset_days,
       attainment_pct, gap_pct
FROM (SELECT * FROM plan ANTI JOIN current_perf USING (day, route)) p
LEFT JOIN current_perf m ON m.route = p.route AND m.day BETWEEN p.day - 7 AND p.day + 7
WHERE p.day IS NOT NULL AND p.route IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.row_no ORDER BY abs(m.day - p.day), m.day) = 1
