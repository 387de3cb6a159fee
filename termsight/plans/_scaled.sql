WITH p AS (SELECT * FROM {{_prepared}}),
s AS (
  SELECT avg(age) AS m_age, coalesce(nullif(stddev_pop(age), 0), 1) AS s_age,
         avg(emp_var_rate) AS m_emp_var_rate, coalesce(nullif(stddev_pop(emp_var_rate), 0), 1) AS s_emp_var_rate,
         avg(cons_conf_idx) AS m_cons_conf_idx, coalesce(nullif(stddev_pop(cons_conf_idx), 0), 1) AS s_cons_conf_idx,
         avg(euribor3m) AS m_euribor3m, coalesce(nullif(stddev_pop(euribor3m), 0), 1) AS s_euribor3m,
         avg(nr_employed) AS m_nr_employed, coalesce(nullif(stddev_pop(nr_employed), 0), 1) AS s_nr_employed,
         avg(campaign) AS m_campaign, coalesce(nullif(stddev_pop(campaign), 0), 1) AS s_campaign,
         avg(pdays) AS m_pdays, coalesce(nullif(stddev_pop(pdays), 0), 1) AS s_pdays,
         avg(cons_price_idx) AS m_cons_price_idx, coalesce(nullif(stddev_pop(cons_price_idx), 0), 1) AS s_cons_price_idx
  FROM p WHERE split = 'train'
)
SELECT p.contact_id, p.split, (p.age - s.m_age) / s.s_age AS age, (p.emp_var_rate - s.m_emp_var_rate) / s.s_emp_var_rate AS emp_var_rate, (p.cons_conf_idx - s.m_cons_conf_idx) / s.s_cons_conf_idx AS cons_conf_idx, (p.euribor3m - s.m_euribor3m) / s.s_euribor3m AS euribor3m, (p.nr_employed - s.m_nr_employed) / s.s_nr_employed AS nr_employed, (p.campaign - s.m_campaign) / s.s_campaign AS campaign, (p.pdays - s.m_pdays) / s.s_pdays AS pdays, (p.cons_price_idx - s.m_cons_price_idx) / s.s_cons_price_idx AS cons_price_idx,
       p.credit_default, p.housing, p.loan, p.contact, p.previous, p.poutcome, p.marital_te, p.education_te, p.job_te, p.month_sin, p.month_cos, p.day_sin, p.day_cos, p.y
FROM p, s
