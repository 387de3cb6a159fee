WITH p AS (SELECT * FROM {{_pr_points}})
SELECT threshold, precision, recall FROM p
UNION ALL
SELECT NULL, 1.0, 0.0 WHERE EXISTS (SELECT 1 FROM p)
