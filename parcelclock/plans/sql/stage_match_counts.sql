SELECT s.stage,
       (SELECT count(*) FROM plan WHERE contains(core_stage, s.keyword)) AS matching_rows,
       (SELECT count(*) FROM plan WHERE plan.stage = s.stage) AS deciding_rows
FROM stages s
UNION ALL
SELECT 'none', count(*), count(*) FROM plan WHERE stage IS NULL
