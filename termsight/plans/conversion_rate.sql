SELECT job AS value, CAST(count(*) AS BIGINT) AS n_total,
       count(*) FILTER (WHERE y = 'yes') / count(*) AS conversion_rate
FROM {{_distinct_contacts}} WHERE job IS NOT NULL GROUP BY job
