SELECT job AS value, y, CAST(count(*) AS BIGINT) AS n
FROM {{_distinct_contacts}} WHERE job IS NOT NULL AND y IS NOT NULL GROUP BY job, y
UNION ALL
SELECT job AS value, NULL AS y, CAST(count(*) AS BIGINT) AS n
FROM {{_distinct_contacts}} WHERE job IS NOT NULL GROUP BY job
