SELECT row_no, dt, route, verified_gap_pct, network_gap, gap_change FROM compared
