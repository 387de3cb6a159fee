SELECT job AS value,
       CAST(count(*) FILTER (WHERE y = 'no') AS BIGINT) AS no_deposit,
       CAST(count(*) FILTER (WHERE y = 'yes') AS BIGINT) AS yes_deposit
FROM {{_distinct_contacts}} WHERE job IS NOT NULL GROUP BY job
