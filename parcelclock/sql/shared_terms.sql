-- The terms on which the jobs' definitions build. A dated row has its date as "day".
WITH
stages (stage, keyword, stage_no, precedence) AS (
    VALUES ('routing', '路由', 1, 6), ('handover', '交件', 2, 4), ('hub_out', '出港', 3, 1),
           ('linehaul', '运输', 4, 5), ('hub_in', '进港', 5, 2), ('delivery', '派签', 6, 3)
),
date_forms (date_form, pattern) AS (
    VALUES ('yyyy-M-d', '[1-9]\d{3}-\d{1,2}-\d{1,2}'),
           ('yyyy/M/d', '[1-9]\d{3}/\d{1,2}/\d{1,2}'),
           ('yyyy.M.d', '[1-9]\d{3}\.\d{1,2}\.\d{1,2}'),
           ('yyyyMMdd', '[1-9]\d{7}'),
           ('M/d/yyyy', '\d{1,2}/\d{1,2}/[1-9]\d{3}')
),
date_heads AS (
    SELECT dt, split_part(split_part(regexp_replace(dt, '^ +', ''), ' ', 1), 'T', 1) AS head
    FROM (
        SELECT dt FROM route_perf UNION SELECT dt FROM route_perf_daily
        UNION SELECT dt FROM stage_delay UNION SELECT dt FROM stage_delay_daily
        UNION SELECT dt FROM action_plan UNION SELECT due_date FROM action_plan
    )
),
readable AS (
    SELECT dt, date_form,
           try_strptime(head, ['%Y-%m-%d', '%m/%d/%Y', '%Y/%m/%d', '%Y.%m.%d', '%Y%m%d'])::DATE AS day
    FROM date_heads JOIN date_forms ON regexp_full_match(head, pattern)
    WHERE day IS NOT NULL
),
all_perf AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(attainment_pct) THEN attainment_pct END AS attainment_pct,
        CASE WHEN isfinite(gap_pct) THEN gap_pct END AS gap_pct
    )
    FROM (
        SELECT *, 'period' AS horizon FROM route_perf
        UNION ALL SELECT *, 'daily' FROM route_perf_daily
    ) LEFT JOIN readable USING (dt)
),
all_delay AS (
    SELECT *,
           [routing_qty, handover_qty, hub_out_qty, linehaul_qty, hub_in_qty, delivery_qty] AS qtys,
           coalesce(list_sum(qtys), 0)::BIGINT AS stage_total,
           CASE WHEN list_max(qtys) > 0 THEN
               ['routing', 'handover', 'hub_out', 'linehaul', 'hub_in', 'delivery']
               [list_position(qtys, list_max(qtys))]
           END AS dominant_stage
    FROM (
        SELECT *, 'period' AS horizon FROM stage_delay
        UNION ALL SELECT *, 'daily' FROM stage_delay_daily
    ) LEFT JOIN readable USING (dt)
),
perf AS (SELECT * FROM all_perf WHERE horizon = 'period'),
delay AS (SELECT * FROM all_delay WHERE horizon = 'period'),
daily_perf AS (SELECT * FROM all_perf WHERE horizon = 'daily'),
perf_days AS (SELECT * FROM perf WHERE day IS NOT NULL AND route IS NOT NULL),
delay_days AS (SELECT * FROM delay WHERE day IS NOT NULL AND route IS NOT NULL),
current_perf AS (
    SELECT * FROM perf_days QUALIFY row_no = max(row_no) OVER (PARTITION BY day, route)
),
current_delay AS (
    SELECT * FROM delay_days QUALIFY row_no = max(row_no) OVER (PARTITION BY day, route)
),
current_daily AS (
    SELECT * FROM daily_perf WHERE day IS NOT NULL AND route IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY day, route)
),
still_listed AS (
    SELECT DISTINCT route FROM daily_perf WHERE route IS NOT NULL AND (day IS NOT NULL OR dt IS NULL)
),
network AS (SELECT route, CASE WHEN isfinite(gap_bp) THEN gap_bp END AS gap_bp FROM all_routes),
filled_cells AS (
    SELECT row_no, last_value(COLUMNS(* EXCLUDE (row_no)) IGNORE NULLS) OVER (ORDER BY row_no)
    FROM action_plan
),
plan AS (
    SELECT f.*, reported.day, due.day AS due_dt, named.stage, named.stage_no,
           CASE WHEN regexp_full_match(reported_gap, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(reported_gap AS DOUBLE))
                THEN try_cast(reported_gap AS DOUBLE) * 100 END AS reported_points
    FROM filled_cells f
    LEFT JOIN readable reported ON reported.dt = f.dt
    LEFT JOIN readable due ON due.dt = f.due_date
    LEFT JOIN stages named ON contains(f.core_stage, named.keyword)
    QUALIFY row_number() OVER (PARTITION BY f.row_no ORDER BY named.precedence) = 1
),
paired AS (
    SELECT p.horizon, d.row_no AS delay_row_no, p.row_no, p.day AS dt, origin_city, dest_city,
           p.route, top3_stages, standard,
           coalesce(printf('% .2f%%', p.attainment_pct), ' nan%') AS attainment_pct,
           coalesce(printf('% .2f%%', p.gap_pct), ' nan%') AS gap_pct,
           impact_qty, missed_qty, qtys,
           [
               CASE WHEN qtys[n] IS NULL OR (qtys[n] = 0 AND stage_total = 0) THEN ' nan%'
                    WHEN stage_total = 0 THEN if(qtys[n] > 0, ' inf%', '-inf%')
                    ELSE printf('% .2f%%', qtys[n]::DOUBLE / stage_total * 100) END
               FOR n IN [1, 2, 3, 4, 5, 6]
           ] AS shares
    FROM all_perf p
    LEFT JOIN (SELECT * FROM all_delay WHERE day IS NOT NULL OR dt IS NULL) d
        ON p.horizon = d.horizon
       AND p.day IS NOT DISTINCT FROM d.day AND p.route IS NOT DISTINCT FROM d.route
    WHERE p.day IS NOT NULL OR p.dt IS NULL
),
report_rows AS (
    SELECT *,
           qtys[1] AS routing_qty, shares[1] AS routing_share,
           qtys[2] AS handover_qty, shares[2] AS handover_share,
           qtys[3] AS hub_out_qty, shares[3] AS hub_out_share,
           qtys[4] AS linehaul_qty, shares[4] AS linehaul_share,
           qtys[5] AS hub_in_qty, shares[5] AS hub_in_share,
           qtys[6] AS delivery_qty, shares[6] AS delivery_share
    FROM paired
),
daily_report AS (SELECT * EXCLUDE (horizon) FROM report_rows WHERE horizon = 'daily'),
period_report AS (
    SELECT * EXCLUDE (horizon) FROM report_rows
    WHERE horizon = 'period' AND dt IN (SELECT day FROM delay)
),
verified AS (
    SELECT p.row_no, p.day AS dt, p.route, p.stage,
           r.gap_pct AS verified_gap_pct, r.missed_qty AS verified_missed_qty,
           if(p.route IS NULL, NULL, first_value(r.qtys[stage_no] IGNORE NULLS) OVER matches)
               AS verified_delay_qty,
           if(p.route IS NULL, NULL, first_value(r.shares[stage_no]) OVER matches)
               AS verified_delay_share
    FROM plan p LEFT JOIN period_report r ON p.day = r.dt AND p.route IS NOT DISTINCT FROM r.route
    WINDOW matches AS (
        PARTITION BY p.row_no ORDER BY r.row_no, r.delay_row_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
),
followed_up AS (
    SELECT p.row_no, p.day AS dt, p.route, p.stage, coalesce(r.route, '消除') AS review_result,
           r.gap_pct AS review_gap_pct, r.missed_qty AS review_missed_qty,
           if(p.route IS NULL OR p.day IS NULL, NULL,
              first_value(r.qtys[stage_no] IGNORE NULLS) OVER matches) AS review_delay_qty,
           if(p.route IS NULL OR p.day IS NULL, NULL,
              first_value(r.shares[stage_no]) OVER matches) AS review_delay_share
    FROM plan p LEFT JOIN daily_report r ON p.route IS NOT DISTINCT FROM r.route
    WINDOW matches AS (
        PARTITION BY p.row_no ORDER BY r.row_no, r.delay_row_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
),
compared AS (
    SELECT v.*,
           if(regexp_matches(verified_gap_pct, '\d'), rtrim(verified_gap_pct, '%')::DOUBLE, 0) AS shown,
           coalesce(printf('% .2f%%', gap_bp / 10000 * 100), ' nan%') AS network_gap,
           coalesce(printf('% .2f%%', (gap_bp / 10000 - shown / 100) * 100), ' nan%') AS gap_change
    FROM verified v LEFT JOIN network n ON v.route IS NOT DISTINCT FROM n.route
)
