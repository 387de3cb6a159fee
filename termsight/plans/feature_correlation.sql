WITH d AS (
  SELECT CAST(age AS DOUBLE) AS age, CAST(emp_var_rate AS DOUBLE) AS emp_var_rate, CAST(cons_conf_idx AS DOUBLE) AS cons_conf_idx, CAST(euribor3m AS DOUBLE) AS euribor3m, CAST(nr_employed AS DOUBLE) AS nr_employed, CAST(campaign AS DOUBLE) AS campaign, CAST(pdays AS DOUBLE) AS pdays, CAST(cons_price_idx AS DOUBLE) AS cons_price_idx, CAST(credit_default AS DOUBLE) AS credit_default, CAST(housing AS DOUBLE) AS housing, CAST(loan AS DOUBLE) AS loan, CAST(contact AS DOUBLE) AS contact, CAST(previous AS DOUBLE) AS previous, CAST(poutcome AS DOUBLE) AS poutcome, CAST(marital_te AS DOUBLE) AS marital_te, CAST(education_te AS DOUBLE) AS education_te, CAST(job_te AS DOUBLE) AS job_te, CAST(month_sin AS DOUBLE) AS month_sin, CAST(month_cos AS DOUBLE) AS month_cos, CAST(day_sin AS DOUBLE) AS day_sin, CAST(day_cos AS DOUBLE) AS day_cos,
         row_number() OVER () AS rid
  FROM {{_prepared}} WHERE split = 'train'
),
v AS (UNPIVOT d ON age, emp_var_rate, cons_conf_idx, euribor3m, nr_employed, campaign, pdays, cons_price_idx, credit_default, housing, loan, contact, previous, poutcome, marital_te, education_te, job_te, month_sin, month_cos, day_sin, day_cos INTO NAME c VALUE x),
p AS (
  SELECT a.c AS x_feature, b.c AS y_feature, count(*) AS n, regr_sxx(b.x, a.x) AS sxx, regr_syy(b.x, a.x) AS syy,
         regr_sxy(b.x, a.x) AS sxy
  FROM v a JOIN v b ON a.rid = b.rid GROUP BY a.c, b.c
),
names AS (SELECT * FROM (VALUES ('age'), ('emp_var_rate'), ('cons_conf_idx'), ('euribor3m'), ('nr_employed'), ('campaign'), ('pdays'), ('cons_price_idx'), ('credit_default'), ('housing'), ('loan'), ('contact'), ('previous'), ('poutcome'), ('marital_te'), ('education_te'), ('job_te'), ('month_sin'), ('month_cos'), ('day_sin'), ('day_cos')) t(c))
SELECT x_feature, y_feature, CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN
         CASE WHEN x_feature = y_feature THEN 1.0 ELSE greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END END AS r
FROM p
UNION ALL
SELECT a.c, b.c, 0, NULL FROM names a, names b
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.x_feature = a.c AND p.y_feature = b.c)
