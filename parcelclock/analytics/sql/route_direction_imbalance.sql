WITH legs AS (
    SELECT * FROM current_perf WHERE attainment_pct IS NOT NULL AND origin_city <> dest_city
    QUALIFY row_no = max(row_no) OVER (PARTITION BY day, origin_city, dest_city)
)
SELECT a.origin_city AS city_a, a.dest_city AS city_b, count(*) AS shared_days,
       avg(a.attainment_pct) AS mean_a_to_b, avg(b.attainment_pct) AS mean_b_to_a,
       count(*) FILTER (a.attainment_pct < b.attainment_pct) AS days_a_to_b_worse
FROM legs a JOIN legs b ON a.day = b.day AND a.origin_city = b.dest_city AND a.dest_city = b.origin_city
WHERE a.origin_city < a.dest_city GROUP BY ALL
