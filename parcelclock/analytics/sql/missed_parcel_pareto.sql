WITH routes AS (
    SELECT route, sum(missed_qty)::BIGINT AS missed_qty FROM current_delay
    GROUP BY route HAVING sum(missed_qty) > 0
)
SELECT *, row_number() OVER ranking AS place,
       sum(missed_qty) OVER ranking / sum(missed_qty) OVER () AS cumulative_share,
       (sum(missed_qty) OVER ranking - missed_qty) * 100 < 80 * sum(missed_qty) OVER () AS in_top_80
FROM routes WINDOW ranking AS (ORDER BY missed_qty DESC, route)
