WITH steps AS (
    SELECT row_no, measure, lag(row_no) OVER versions AS previous_row_no, day AS dt, route,
           lag(new_value) OVER versions AS old_value, new_value
    FROM delay_days UNPIVOT INCLUDE NULLS (new_value FOR measure IN (COLUMNS('_qty$')))
    WINDOW versions AS (PARTITION BY day, route, measure ORDER BY row_no)
)
SELECT * FROM steps WHERE previous_row_no IS NOT NULL AND old_value IS DISTINCT FROM new_value
