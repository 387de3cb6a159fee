WITH u AS (
  UNPIVOT (SELECT y, job, marital, education FROM {{_engineered}}) ON job, marital, education
  INTO NAME column_name VALUE value
),
g AS (SELECT column_name, value, count(*) AS n, sum(y) AS k FROM u WHERE value IS NOT NULL GROUP BY column_name, value)
SELECT column_name, value, CAST(n AS BIGINT) AS n, CAST(k / n AS DOUBLE) AS te FROM g
