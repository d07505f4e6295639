WITH pairs AS (
    SELECT origin_city, standard, date_trunc('month', day)::DATE AS month_start, qtys
    FROM current_perf JOIN current_delay USING (day, route)
),
cubed AS (
    SELECT grouping(origin_city, standard, month_start)::INTEGER AS rolled_up, origin_city, standard,
           month_start, stage, count(*) AS route_days, coalesce(sum(qtys[stage_no]), 0)::BIGINT AS qty
    FROM pairs, stages GROUP BY stage, CUBE (origin_city, standard, month_start)
)
SELECT *, qty / nullif(sum(qty) OVER (PARTITION BY rolled_up, origin_city, standard, month_start), 0)
          AS share
FROM cubed
