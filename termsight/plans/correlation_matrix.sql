WITH d AS (
  SELECT CAST(age AS DOUBLE) AS age, CAST(duration AS DOUBLE) AS duration, CAST(campaign AS DOUBLE) AS campaign,
         CAST(pdays AS DOUBLE) AS pdays, CAST(previous AS DOUBLE) AS previous, emp_var_rate, cons_price_idx,
         cons_conf_idx, euribor3m, nr_employed, CAST(CASE y WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS DOUBLE) AS y,
         row_number() OVER () AS rid
  FROM {{_distinct_contacts}}
),
v AS (UNPIVOT d ON age, duration, campaign, pdays, previous, emp_var_rate, cons_price_idx, cons_conf_idx, euribor3m, nr_employed, y
      INTO NAME c VALUE x),
p AS (
  SELECT a.c AS x_column, b.c AS y_column, count(*) AS n, regr_sxx(b.x, a.x) AS sxx, regr_syy(b.x, a.x) AS syy,
         regr_sxy(b.x, a.x) AS sxy
  FROM v a JOIN v b ON a.rid = b.rid GROUP BY a.c, b.c
)
SELECT x_column, y_column, CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN
         CASE WHEN x_column = y_column THEN 1.0 ELSE greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END END AS r
FROM p
UNION ALL
SELECT a.c, b.c, 0, NULL FROM (SELECT DISTINCT c FROM (VALUES ('age'), ('duration'), ('campaign'), ('pdays'), ('previous'),
  ('emp_var_rate'), ('cons_price_idx'), ('cons_conf_idx'), ('euribor3m'), ('nr_employed'), ('y')) t(c)) a,
  (SELECT DISTINCT c FROM (VALUES ('age'), ('duration'), ('campaign'), ('pdays'), ('previous'),
  ('emp_var_rate'), ('cons_price_idx'), ('cons_conf_idx'), ('euribor3m'), ('nr_employed'), ('y')) t(c)) b
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.x_column = a.c AND p.y_column = b.c)
