WITH s AS (SELECT * FROM {{_scaled}}),
q AS (SELECT * FROM s WHERE split = 'test' AND s.age IS NOT NULL AND s.emp_var_rate IS NOT NULL AND s.cons_conf_idx IS NOT NULL AND s.euribor3m IS NOT NULL AND s.nr_employed IS NOT NULL AND s.campaign IS NOT NULL AND s.pdays IS NOT NULL AND s.cons_price_idx IS NOT NULL AND s.credit_default IS NOT NULL AND s.housing IS NOT NULL AND s.loan IS NOT NULL AND s.contact IS NOT NULL AND s.previous IS NOT NULL AND s.poutcome IS NOT NULL AND s.marital_te IS NOT NULL AND s.education_te IS NOT NULL AND s.job_te IS NOT NULL AND s.month_sin IS NOT NULL AND s.month_cos IS NOT NULL AND s.day_sin IS NOT NULL AND s.day_cos IS NOT NULL),
c AS (SELECT * FROM s WHERE split = 'train' AND s.age IS NOT NULL AND s.emp_var_rate IS NOT NULL AND s.cons_conf_idx IS NOT NULL AND s.euribor3m IS NOT NULL AND s.nr_employed IS NOT NULL AND s.campaign IS NOT NULL AND s.pdays IS NOT NULL AND s.cons_price_idx IS NOT NULL AND s.credit_default IS NOT NULL AND s.housing IS NOT NULL AND s.loan IS NOT NULL AND s.contact IS NOT NULL AND s.previous IS NOT NULL AND s.poutcome IS NOT NULL AND s.marital_te IS NOT NULL AND s.education_te IS NOT NULL AND s.job_te IS NOT NULL AND s.month_sin IS NOT NULL AND s.month_cos IS NOT NULL AND s.day_sin IS NOT NULL AND s.day_cos IS NOT NULL),
pairs AS (
  SELECT q.contact_id AS qid, c.contact_id AS cid, c.y AS cy, (q.age - c.age) * (q.age - c.age) + (q.emp_var_rate - c.emp_var_rate) * (q.emp_var_rate - c.emp_var_rate) + (q.cons_conf_idx - c.cons_conf_idx) * (q.cons_conf_idx - c.cons_conf_idx) + (q.euribor3m - c.euribor3m) * (q.euribor3m - c.euribor3m) + (q.nr_employed - c.nr_employed) * (q.nr_employed - c.nr_employed) + (q.campaign - c.campaign) * (q.campaign - c.campaign) + (q.pdays - c.pdays) * (q.pdays - c.pdays) + (q.cons_price_idx - c.cons_price_idx) * (q.cons_price_idx - c.cons_price_idx) + (q.credit_default - c.credit_default) * (q.credit_default - c.credit_default) + (q.housing - c.housing) * (q.housing - c.housing) + (q.loan - c.loan) * (q.loan - c.loan) + (q.contact - c.contact) * (q.contact - c.contact) + (q.previous - c.previous) * (q.previous - c.previous) + (q.poutcome - c.poutcome) * (q.poutcome - c.poutcome) + (q.marital_te - c.marital_te) * (q.marital_te - c.marital_te) + (q.education_te - c.education_te) * (q.education_te - c.education_te) + (q.job_te - c.job_te) * (q.job_te - c.job_te) + (q.month_sin - c.month_sin) * (q.month_sin - c.month_sin) + (q.month_cos - c.month_cos) * (q.month_cos - c.month_cos) + (q.day_sin - c.day_sin) * (q.day_sin - c.day_sin) + (q.day_cos - c.day_cos) * (q.day_cos - c.day_cos) AS d2
  FROM q, c
)
SELECT qid AS contact_id, CAST(row_number() OVER (PARTITION BY qid ORDER BY round(sqrt(d2), 9), cid) AS INTEGER) AS rank,
       cid AS neighbour_id, sqrt(d2) AS distance, cy
FROM pairs
QUALIFY row_number() OVER (PARTITION BY qid ORDER BY round(sqrt(d2), 9), cid) <= 15
