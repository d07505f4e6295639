WITH marked AS (
    SELECT p.*, d.missed_qty,
           day IS NOT NULL AND route IS NOT NULL
               AND row_number() OVER (PARTITION BY province, day, route) = 1 AS is_problem,
           m.row_no IS NOT NULL AS measured,
           route NOT IN (SELECT route FROM still_listed) AS cleared
    FROM plan p LEFT JOIN current_perf m USING (day, route)
    LEFT JOIN current_delay d USING (day, route)
)
SELECT province, count(*) AS plan_rows, count(*) FILTER (is_problem) AS problems,
       count(*) FILTER (is_problem AND measured) AS measured_problems,
       coalesce(sum(missed_qty) FILTER (is_problem), 0)::BIGINT AS missed_qty,
       count(DISTINCT route) AS routes, count(DISTINCT route) FILTER (cleared) AS cleared_routes,
       cleared_routes / nullif(routes, 0) AS cleared_share
FROM marked GROUP BY province
