WITH counted AS (
    SELECT province, coalesce(stage, 'none') AS named_stage,
           coalesce(dominant_stage, 'none') AS measured_stage, count(*) AS plan_rows
    FROM plan JOIN current_delay USING (day, route) GROUP BY ALL
)
SELECT *, plan_rows / sum(plan_rows) OVER (PARTITION BY province, named_stage) AS share FROM counted
