WITH p AS (SELECT * FROM {{_prepared}}),
s AS (
  SELECT avg(age) AS m1, coalesce(nullif(stddev_pop(age), 0), 1) AS s1,
         avg(emp_var_rate) AS m2, coalesce(nullif(stddev_pop(emp_var_rate), 0), 1) AS s2,
         avg(cons_conf_idx) AS m3, coalesce(nullif(stddev_pop(cons_conf_idx), 0), 1) AS s3,
         avg(euribor3m) AS m4, coalesce(nullif(stddev_pop(euribor3m), 0), 1) AS s4,
         avg(nr_employed) AS m5, coalesce(nullif(stddev_pop(nr_employed), 0), 1) AS s5,
         avg(campaign) AS m6, coalesce(nullif(stddev_pop(campaign), 0), 1) AS s6,
         avg(pdays) AS m7, coalesce(nullif(stddev_pop(pdays), 0), 1) AS s7,
         avg(cons_price_idx) AS m8, coalesce(nullif(stddev_pop(cons_price_idx), 0), 1) AS s8
  FROM p WHERE split = 'train'
)
SELECT contact_id, split,
       (age - m1) / s1 AS age, (emp_var_rate - m2) / s2 AS emp_var_rate, (cons_conf_idx - m3) / s3 AS cons_conf_idx,
       (euribor3m - m4) / s4 AS euribor3m, (nr_employed - m5) / s5 AS nr_employed, (campaign - m6) / s6 AS campaign,
       (pdays - m7) / s7 AS pdays, (cons_price_idx - m8) / s8 AS cons_price_idx
FROM p, s
