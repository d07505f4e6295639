WITH lists AS (
    SELECT row_no,
           coalesce(list(stage ORDER BY instr(top3_stages, keyword))
                    FILTER (contains(top3_stages, keyword)), []) AS stated,
           coalesce(list(stage ORDER BY qtys[stage_no] DESC, stage_no)
                    FILTER (qtys[stage_no] > 0), [])[1:3] AS measured
    FROM delay, stages WHERE top3_stages IS NOT NULL GROUP BY row_no
)
SELECT *, list_sort(stated) = list_sort(measured) AS same_stages FROM lists WHERE stated <> measured
