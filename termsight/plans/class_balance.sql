WITH c AS (SELECT y, CAST(count(*) AS BIGINT) AS n FROM {{_distinct_contacts}} WHERE y IS NOT NULL GROUP BY y)
SELECT y, n, n / sum(n) OVER () AS share FROM c
