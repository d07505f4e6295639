WITH rates AS (SELECT * FROM current_perf WHERE attainment_pct BETWEEN 0 AND 100),
levels AS (
    SELECT route, median(attainment_pct) AS median_pct FROM rates GROUP BY route HAVING count(*) >= 10
),
spreads AS (
    SELECT route, median_pct, median(abs(attainment_pct - median_pct)) AS mad
    FROM rates JOIN levels USING (route) GROUP BY ALL
)
SELECT route, day AS dt, attainment_pct, median_pct, mad,
       0.6745 * (attainment_pct - median_pct) / mad AS score
FROM rates JOIN spreads USING (route) WHERE mad > 0 AND score < -3.5
