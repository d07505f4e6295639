SELECT day AS dt, origin_city,
       row_number() OVER (PARTITION BY day, origin_city ORDER BY impact_qty DESC, route)::INTEGER
           AS place,
       route, impact_qty,
       impact_qty / sum(impact_qty) OVER (PARTITION BY day, origin_city) AS origin_share,
       dominant_stage
FROM current_perf LEFT JOIN current_delay USING (day, route)
WHERE origin_city IS NOT NULL AND impact_qty > 0
QUALIFY place <= 3
