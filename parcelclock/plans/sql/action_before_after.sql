SELECT p.row_no, p.route, due_dt, stage, rates.*, quantities.*
FROM plan p,
LATERAL (
    SELECT count(attainment_pct) FILTER (m.day < due_dt) AS days_before,
           count(attainment_pct) FILTER (m.day > due_dt) AS days_after,
           avg(attainment_pct) FILTER (m.day < due_dt) AS attainment_before,
           avg(attainment_pct) FILTER (m.day > due_dt) AS attainment_after
    FROM current_perf m WHERE m.route = p.route AND abs(m.day - due_dt) <= 7
) rates,
LATERAL (
    SELECT avg(qtys[stage_no]) FILTER (m.day < due_dt) AS stage_qty_before,
           avg(qtys[stage_no]) FILTER (m.day > due_dt) AS stage_qty_after
    FROM current_delay m WHERE m.route = p.route AND abs(m.day - due_dt) <= 7
) quantities
WHERE p.route IS NOT NULL AND due_dt IS NOT NULL
