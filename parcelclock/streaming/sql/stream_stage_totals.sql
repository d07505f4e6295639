WITH windows AS (
    SELECT day - back::INTEGER AS window_start, stage, count(*) AS reports,
           coalesce(sum(qtys[stage_no]), 0)::BIGINT AS qty
    FROM (SELECT DISTINCT day, route, qtys FROM delay_days), range(7) days (back), stages GROUP BY ALL
)
SELECT *, qty / nullif(sum(qty) OVER (PARTITION BY window_start), 0) AS share FROM windows
