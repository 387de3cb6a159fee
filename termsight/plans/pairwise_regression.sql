WITH d AS (SELECT * FROM {{_distinct_contacts}}),
l AS (
  SELECT 'euribor3m' AS x_column, 'nr_employed' AS y_column, regr_count(nr_employed, euribor3m) AS n,
         regr_sxx(nr_employed, euribor3m) AS sxx, regr_syy(nr_employed, euribor3m) AS syy, regr_sxy(nr_employed, euribor3m) AS sxy,
         regr_avgx(nr_employed, euribor3m) AS mx, regr_avgy(nr_employed, euribor3m) AS my FROM d
  UNION ALL
  SELECT 'euribor3m', 'emp_var_rate', regr_count(emp_var_rate, euribor3m), regr_sxx(emp_var_rate, euribor3m),
         regr_syy(emp_var_rate, euribor3m), regr_sxy(emp_var_rate, euribor3m), regr_avgx(emp_var_rate, euribor3m),
         regr_avgy(emp_var_rate, euribor3m) FROM d
  UNION ALL
  SELECT 'nr_employed', 'emp_var_rate', regr_count(emp_var_rate, nr_employed), regr_sxx(emp_var_rate, nr_employed),
         regr_syy(emp_var_rate, nr_employed), regr_sxy(emp_var_rate, nr_employed), regr_avgx(emp_var_rate, nr_employed),
         regr_avgy(emp_var_rate, nr_employed) FROM d
)
SELECT x_column, y_column, CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM l
