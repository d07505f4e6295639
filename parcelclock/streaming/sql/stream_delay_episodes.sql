WITH heavy AS (SELECT * FROM delay_days WHERE missed_qty >= 100),
starts AS (
    SELECT DISTINCT a.route, a.day
    FROM heavy a ANTI JOIN heavy b ON a.route = b.route AND b.day BETWEEN a.day - 2 AND a.day - 1
)
SELECT h.route, s.day AS start_dt, max(h.day) AS end_dt, count(DISTINCT h.day) AS heavy_days,
       max(missed_qty) AS peak_missed_qty
FROM heavy h ASOF JOIN starts s ON h.route = s.route AND h.day >= s.day GROUP BY ALL
