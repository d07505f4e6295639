SELECT origin_city, date_trunc('week', day)::DATE AS week_start, count(*) AS route_days,
       count(*) FILTER (gap_pct < -10) AS lagging_days,
       coalesce(sum(impact_qty), 0)::BIGINT AS impact_qty
FROM current_perf WHERE origin_city IS NOT NULL GROUP BY ALL
