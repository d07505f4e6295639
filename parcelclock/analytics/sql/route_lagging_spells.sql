WITH lagging AS (SELECT * FROM current_perf WHERE gap_pct < -10),
starts AS (
    SELECT a.route, a.day FROM lagging a ANTI JOIN lagging b ON a.route = b.route AND b.day = a.day - 1
)
SELECT l.route, s.day AS start_dt, max(l.day) AS end_dt, count(*) AS days, min(gap_pct) AS worst_gap,
       coalesce(sum(impact_qty), 0)::BIGINT AS impact_qty,
       max(l.day) = (SELECT max(day) FROM current_perf) AS ongoing
FROM lagging l ASOF JOIN starts s ON l.route = s.route AND l.day >= s.day
GROUP BY l.route, s.day HAVING count(*) >= 3
