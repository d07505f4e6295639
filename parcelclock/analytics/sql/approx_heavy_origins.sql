SELECT origin_city, sum(impact_qty)::BIGINT AS impact_estimate,
       sum(sum(impact_qty)) OVER ()::BIGINT AS total_impact
FROM perf WHERE origin_city IS NOT NULL AND impact_qty > 0 GROUP BY origin_city
QUALIFY impact_estimate >= 0.005 * total_impact
