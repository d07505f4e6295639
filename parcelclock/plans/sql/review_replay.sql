WITH listings AS (SELECT DISTINCT day, route FROM all_perf WHERE day IS NOT NULL),
cases AS (
    SELECT province, route, min(day) AS opened FROM plan WHERE route IS NOT NULL GROUP BY ALL
),
reviews AS (
    SELECT province, dates.day, listings.route IS NOT NULL AS listed,
           lag(listed) OVER (PARTITION BY province, cases.route ORDER BY dates.day) AS listed_before
    FROM cases JOIN (SELECT DISTINCT day FROM listings) dates ON dates.day > opened
    LEFT JOIN listings ON listings.day = dates.day AND listings.route = cases.route
)
SELECT province, day AS dt, count(*) AS reviewed_routes, count(*) FILTER (listed) AS listed_routes,
       count(*) FILTER (NOT listed) AS cleared_routes,
       count(*) FILTER (listed AND NOT listed_before) AS returned_routes
FROM reviews GROUP BY ALL
