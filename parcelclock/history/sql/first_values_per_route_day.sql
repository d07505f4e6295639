SELECT day AS dt, route, count(*) AS source_rows,
       any_value(COLUMNS('top3_stages|_qty$') ORDER BY row_no)
FROM delay_days GROUP BY day, route
