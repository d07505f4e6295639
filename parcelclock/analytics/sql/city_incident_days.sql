WITH days AS (
    SELECT if(stage IN ('handover', 'hub_out'), origin_city, dest_city) AS city, stage, day,
           count(*) AS routes, coalesce(sum(qtys[stage_no]), 0)::BIGINT AS qty
    FROM current_perf JOIN current_delay USING (day, route), stages
    WHERE stage NOT IN ('routing', 'linehaul') GROUP BY ALL
)
SELECT city, stage, d.day AS dt, d.routes, d.qty, count(*) AS baseline_days, avg(b.qty) AS baseline_mean
FROM days d JOIN days b USING (city, stage)
WHERE d.day - b.day BETWEEN 1 AND 14 AND d.routes >= 3 AND d.qty > 0
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 7 AND d.qty * count(*) > 3 * sum(b.qty)
