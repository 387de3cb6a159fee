WITH c AS (SELECT y, count(*) AS n_rows FROM {{_prepared}} WHERE split = 'train' GROUP BY y)
SELECT CAST(y AS INTEGER) AS y, CAST(n_rows AS BIGINT) AS n_rows, sum(n_rows) OVER () / (2 * n_rows) AS weight FROM c
