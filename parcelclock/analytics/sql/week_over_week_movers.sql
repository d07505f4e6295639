WITH weeks AS (
    SELECT route, date_trunc('week', day)::DATE AS week_start,
           coalesce(sum(missed_qty), 0)::BIGINT AS qty
    FROM current_delay GROUP BY ALL
)
SELECT w.week_start, if(w.qty > p.qty, 'worse', 'better') AS direction,
       row_number() OVER (
           PARTITION BY w.week_start, w.qty > p.qty ORDER BY abs(w.qty - p.qty) DESC, w.route
       )::INTEGER AS place,
       w.route, w.qty AS missed_qty, p.qty AS previous_qty, w.qty - p.qty AS change_qty
FROM weeks w JOIN weeks p ON p.route = w.route AND p.week_start = w.week_start - 7
WHERE w.qty <> p.qty
QUALIFY place <= 20
