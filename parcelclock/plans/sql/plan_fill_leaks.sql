WITH texts AS (
    SELECT row_no, max(if(route IS NULL, NULL, row_no)) OVER (ORDER BY row_no) AS block_start,
           COLUMNS(* EXCLUDE (row_no, province, route))::VARCHAR
    FROM action_plan
),
cells AS (
    SELECT row_no, block_start, column_name,
           max(if(cell IS NULL, NULL, row_no)) OVER (PARTITION BY column_name ORDER BY row_no)
               AS from_row_no
    FROM texts
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, block_start))))
)
SELECT c.row_no, column_name, from_row_no,
       here.province IS DISTINCT FROM there.province AS crosses_province
FROM cells c JOIN plan here ON here.row_no = c.row_no JOIN plan there ON there.row_no = from_row_no
WHERE from_row_no < block_start
