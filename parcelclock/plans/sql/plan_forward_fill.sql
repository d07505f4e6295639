SELECT * EXCLUDE (day, due_dt, stage, stage_no, reported_points) REPLACE (day AS dt) FROM plan
