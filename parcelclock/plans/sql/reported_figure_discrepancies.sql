SELECT p.row_no, 'missed_qty' AS measure, province, day AS dt, route,
       reported_missed_qty::DOUBLE AS reported, missed_qty::DOUBLE AS measured
FROM plan p JOIN current_delay USING (day, route) WHERE reported_missed_qty <> missed_qty
UNION ALL
SELECT p.row_no, 'delay_qty', province, day, route, reported_delay_qty, qtys[stage_no]
FROM plan p JOIN current_delay USING (day, route) WHERE reported_delay_qty <> qtys[stage_no]
UNION ALL
SELECT p.row_no, 'gap_pct', province, day, route, reported_points, gap_pct
FROM plan p JOIN current_perf USING (day, route) WHERE abs(reported_points - gap_pct) > 0.05
