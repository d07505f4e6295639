WITH weeks AS (
    SELECT route, date_trunc('week', day)::DATE AS week_start, count(*) AS lagging_days,
           min(gap_pct) AS worst_gap, coalesce(sum(impact_qty), 0)::BIGINT AS impact_qty
    FROM current_perf WHERE gap_pct < -10 GROUP BY ALL HAVING count(*) >= 3
)
SELECT *, EXISTS (SELECT 1 FROM plan WHERE plan.route = weeks.route) AS ever_reported
FROM weeks
WHERE NOT EXISTS (
    SELECT 1 FROM plan WHERE plan.route = weeks.route AND day - week_start BETWEEN 0 AND 6
)
