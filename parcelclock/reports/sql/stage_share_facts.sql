SELECT row_no, stage, day AS dt, route, qtys[stage_no] AS qty, stage_total,
       qty / nullif(stage_total, 0) AS share
FROM delay, stages
