WITH steps AS (
    SELECT coalesce(a.dominant_stage, 'none') AS from_stage,
           coalesce(b.dominant_stage, 'none') AS to_stage, count(*) AS transitions
    FROM current_delay a JOIN current_delay b ON a.route = b.route AND b.day = a.day + 1 GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_stage) AS probability FROM steps
