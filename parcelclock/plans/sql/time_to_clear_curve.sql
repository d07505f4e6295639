WITH subjects AS (
    SELECT DISTINCT day, route, stage FROM plan SEMI JOIN perf_days USING (day, route)
    WHERE stage IS NOT NULL
),
export_dates AS (SELECT DISTINCT day AS export_day FROM perf WHERE day IS NOT NULL),
fates AS (
    SELECT s.stage, s.day, max(export_day) AS last_day,
           min(export_day) FILTER (listed.route IS NULL) AS clear_day
    FROM subjects s JOIN export_dates ON export_day >= s.day
    LEFT JOIN current_perf listed ON listed.route = s.route AND listed.day = export_day
    GROUP BY s.stage, s.day, s.route
),
endings AS (
    SELECT stage, (coalesce(clear_day, last_day) - day)::INTEGER AS days,
           count(clear_day) AS cleared, count(*) - count(clear_day) AS censored
    FROM fates GROUP BY ALL
),
risks AS (
    SELECT stage, days,
           sum(cleared + censored) OVER (PARTITION BY stage ORDER BY days DESC)::BIGINT AS at_risk,
           cleared, censored
    FROM endings
)
SELECT *, product(1 - cleared / at_risk) OVER (PARTITION BY stage ORDER BY days) AS still_open
FROM risks
