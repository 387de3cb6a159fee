SELECT CASE WHEN y = 'yes' THEN 1 ELSE 0 END AS label,
       (5.0 - euribor3m) / 5.0 AS score,
       CASE WHEN (5.0 - euribor3m) / 5.0 > 0.5 THEN 1 ELSE 0 END AS prediction
FROM {{_distinct_contacts}} WHERE y IN ('yes', 'no') AND euribor3m IS NOT NULL
