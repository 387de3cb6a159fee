SELECT contact_id,
       CASE WHEN age > 0 THEN ln(age) END AS age,
       CAST(emp_var_rate AS DOUBLE) AS emp_var_rate,
       -cons_conf_idx AS cons_conf_idx,
       CAST(((CAST(trunc(euribor3m) AS BIGINT) % 256) + 256) % 256 AS INTEGER) AS euribor3m,
       CASE WHEN nr_employed > 0 THEN ln(nr_employed) END AS nr_employed,
       CAST(((CAST(campaign AS BIGINT) % 256) + 256) % 256 AS INTEGER) AS campaign,
       CAST(((CAST(CASE WHEN pdays = 999 THEN 0 ELSE pdays END AS BIGINT) % 256) + 256) % 256 AS INTEGER) AS pdays,
       CASE WHEN cons_price_idx > 0 THEN ln(cons_price_idx) END AS cons_price_idx,
       CASE credit_default WHEN 'no' THEN 1 WHEN 'yes' THEN 0 WHEN 'unknown' THEN 0 END AS credit_default,
       CASE housing WHEN 'yes' THEN 1 WHEN 'no' THEN 0 WHEN 'unknown' THEN 0 END AS housing,
       CASE loan WHEN 'yes' THEN 1 WHEN 'no' THEN 0 WHEN 'unknown' THEN 0 END AS loan,
       CASE contact WHEN 'cellular' THEN 1 WHEN 'telephone' THEN 0 END AS contact,
       CASE WHEN previous > 0 THEN 1 ELSE 0 END AS previous,
       CASE poutcome WHEN 'success' THEN 1 WHEN 'failure' THEN 0 WHEN 'nonexistent' THEN 0 END AS poutcome,
       sin(mo / 12 * 2 * pi()) AS month_sin, cos(mo / 12 * 2 * pi()) AS month_cos,
       sin(dw / 7 * 2 * pi()) AS day_sin, cos(dw / 7 * 2 * pi()) AS day_cos,
       CASE y WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS y,
       job, marital, education
FROM (
  SELECT *,
         CAST(CASE month WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5
              WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10
              WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END AS DOUBLE) AS mo,
         CAST(CASE day_of_week WHEN 'mon' THEN 1 WHEN 'tue' THEN 2 WHEN 'wed' THEN 3 WHEN 'thu' THEN 4
              WHEN 'fri' THEN 5 WHEN 'sat' THEN 6 WHEN 'sun' THEN 7 END AS DOUBLE) AS dw
  FROM {{_distinct_contacts}}
  WHERE credit_default IN ('no', 'yes', 'unknown') AND housing IN ('no', 'yes', 'unknown')
    AND loan IN ('no', 'yes', 'unknown') AND contact IN ('cellular', 'telephone')
    AND poutcome IN ('failure', 'nonexistent', 'success') AND y IN ('yes', 'no')
    AND campaign IS NOT NULL AND pdays IS NOT NULL AND euribor3m IS NOT NULL
)
