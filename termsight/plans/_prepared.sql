WITH e AS (SELECT * FROM {{_engineered}}),
n AS (SELECT count(*) AS n FROM e),
s AS (
  SELECT e.*,
         avg(y) OVER (PARTITION BY marital) AS m_te,
         avg(y) OVER (PARTITION BY education) AS e_te,
         avg(y) OVER (PARTITION BY job) AS j_te,
         row_number() OVER (ORDER BY md5('11:split:' || CAST(contact_id AS VARCHAR)), contact_id) - 1 AS split_rank
  FROM e
)
SELECT contact_id, age, emp_var_rate, cons_conf_idx, euribor3m, nr_employed, campaign, pdays, cons_price_idx,
       credit_default, housing, loan, contact, previous, poutcome,
       CASE WHEN marital IS NOT NULL THEN m_te END AS marital_te,
       CASE WHEN education IS NOT NULL THEN e_te END AS education_te,
       CASE WHEN job IS NOT NULL THEN j_te END AS job_te,
       month_sin, month_cos, day_sin, day_cos, y,
       CASE WHEN split_rank < (n.n + 4) // 5 THEN 'test' ELSE 'train' END AS split,
       job, marital, education
FROM s, n
