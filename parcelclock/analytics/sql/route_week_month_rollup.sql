WITH periods AS (
    SELECT grain, date_trunc(grain, day)::DATE AS period_start, route, count(*) AS days_listed,
           avg(attainment_pct) AS mean_attainment, sum(coalesce(COLUMNS('_qty$'), 0))::BIGINT
    FROM current_perf LEFT JOIN current_delay USING (day, route), (VALUES ('week'), ('month')) g (grain)
    GROUP BY 1, 2, 3
)
SELECT *, (
    SELECT stage FROM (
        SELECT stage, stage_no, [routing_qty, handover_qty, hub_out_qty, linehaul_qty, hub_in_qty,
                                 delivery_qty][stage_no] AS qty
        FROM stages
    ) WHERE qty > 0 ORDER BY qty DESC, stage_no LIMIT 1
) AS dominant_stage
FROM periods
