WITH open AS (
    SELECT *, (SELECT max(day) FROM daily_perf) AS today FROM plan SEMI JOIN still_listed USING (route)
)
SELECT province, owner_dept, owner, count(*) AS open_actions,
       count(*) FILTER (due_dt < today) AS overdue_actions,
       count(*) FILTER (due_dt IS NULL) AS undated_actions,
       count(DISTINCT route) FILTER (due_dt < today) AS overdue_routes,
       (max(today) - min(due_dt))::INTEGER AS max_days_overdue
FROM open GROUP BY province, owner_dept, owner HAVING overdue_actions > 0
