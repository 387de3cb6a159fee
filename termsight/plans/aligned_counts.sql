WITH c AS (
  SELECT job AS value,
         count(*) FILTER (WHERE y = 'no') AS n_no,
         count(*) FILTER (WHERE y = 'yes') AS n_yes,
         count(*) AS n_all
  FROM {{_distinct_contacts}} WHERE job IS NOT NULL GROUP BY job
)
SELECT value, CAST(n_no AS BIGINT) AS no_deposit,
       CAST(CASE WHEN n_yes > 0 THEN n_yes END AS BIGINT) AS yes_deposit,
       CASE WHEN n_yes > 0 THEN n_yes / n_all END AS rate
FROM c WHERE n_no > 0
