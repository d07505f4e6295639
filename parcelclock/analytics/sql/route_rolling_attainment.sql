SELECT route, day AS dt, attainment_pct,
       count(attainment_pct) OVER short AS days_7, avg(attainment_pct) OVER short AS mean_7,
       count(attainment_pct) OVER long AS days_28, avg(attainment_pct) OVER long AS mean_28,
       lag(day) OVER (PARTITION BY route ORDER BY day) AS previous_dt
FROM current_perf
WINDOW short AS (PARTITION BY route ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING),
       long AS (PARTITION BY route ORDER BY day RANGE INTERVAL 27 DAYS PRECEDING)
