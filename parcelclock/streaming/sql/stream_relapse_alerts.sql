WITH deadlines AS (
    SELECT route, due_dt, province, owner FROM plan WHERE due_dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY route ORDER BY due_dt DESC, row_no DESC) = 1
)
SELECT DISTINCT route, day AS dt, due_dt, (day - due_dt)::INTEGER AS days_after_due, province, owner
FROM perf_days JOIN deadlines USING (route) WHERE gap_pct < -10 AND day > due_dt
