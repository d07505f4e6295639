WITH p AS (SELECT day, count(*) AS n, count(DISTINCT route) AS routes FROM perf GROUP BY day),
     d AS (SELECT day, count(*) AS n, count(DISTINCT route) AS routes FROM delay GROUP BY day)
SELECT day AS dt, coalesce(p.n, 0) AS perf_rows, coalesce(d.n, 0) AS delay_rows,
       coalesce(p.routes, 0) AS perf_routes, coalesce(d.routes, 0) AS delay_routes,
       perf_rows > 0 AND delay_rows > 0 AS in_both
FROM p FULL JOIN d USING (day) WHERE day IS NOT NULL
