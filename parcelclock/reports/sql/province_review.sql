SELECT p.row_no, province, p.day AS dt, p.route,
       coalesce(printf('% .2f%%', reported_points), ' nan%') AS reported_gap, verified_gap_pct,
       reported_missed_qty, verified_missed_qty, reported_delay_qty, verified_delay_qty,
       reported_delay_share, verified_delay_share, core_stage, main_site, action, owner_dept, owner,
       due_date, review_result, network_gap, gap_change, review_gap_pct, review_missed_qty,
       review_delay_qty, review_delay_share
FROM plan p JOIN compared USING (row_no) JOIN followed_up USING (row_no)
