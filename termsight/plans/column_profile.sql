WITH s AS (
  SELECT count(*) AS row_count,
         count(*) - count(contact_id) AS contact_id, count(*) - count(campaign_id) AS campaign_id,
         count(*) - count(client_id) AS client_id, count(*) - count(contacted_at) AS contacted_at,
         count(*) - count(loaded_at) AS loaded_at, count(*) - count(age) AS age, count(*) - count(job) AS job,
         count(*) - count(marital) AS marital, count(*) - count(education) AS education,
         count(*) - count(credit_default) AS credit_default, count(*) - count(housing) AS housing,
         count(*) - count(loan) AS loan, count(*) - count(contact) AS contact, count(*) - count(month) AS month,
         count(*) - count(day_of_week) AS day_of_week, count(*) - count(duration) AS duration,
         count(*) - count(campaign) AS campaign, count(*) - count(pdays) AS pdays,
         count(*) - count(previous) AS previous, count(*) - count(poutcome) AS poutcome,
         count(*) - count(emp_var_rate) AS emp_var_rate, count(*) - count(cons_price_idx) AS cons_price_idx,
         count(*) - count(cons_conf_idx) AS cons_conf_idx, count(*) - count(euribor3m) AS euribor3m,
         count(*) - count(nr_employed) AS nr_employed, count(*) - count(y) AS y
  FROM campaign_contacts
),
u AS (
  UNPIVOT (SELECT * EXCLUDE (row_count) FROM s) ON COLUMNS(*) INTO NAME column_name VALUE null_count
),
t AS (
  SELECT * FROM (VALUES
    ('contact_id', 1, 'bigint'), ('campaign_id', 2, 'bigint'), ('client_id', 3, 'bigint'),
    ('contacted_at', 4, 'timestamp'), ('loaded_at', 5, 'timestamp'), ('age', 6, 'int'), ('job', 7, 'string'),
    ('marital', 8, 'string'), ('education', 9, 'string'), ('credit_default', 10, 'string'),
    ('housing', 11, 'string'), ('loan', 12, 'string'), ('contact', 13, 'string'), ('month', 14, 'string'),
    ('day_of_week', 15, 'string'), ('duration', 16, 'int'), ('campaign', 17, 'int'), ('pdays', 18, 'int'),
    ('previous', 19, 'int'), ('poutcome', 20, 'string'), ('emp_var_rate', 21, 'double'),
    ('cons_price_idx', 22, 'double'), ('cons_conf_idx', 23, 'double'), ('euribor3m', 24, 'double'),
    ('nr_employed', 25, 'double'), ('y', 26, 'string')) v(column_name, position, data_type)
)
SELECT t.column_name, CAST(t.position AS INTEGER) AS position, t.data_type,
       CAST(s.row_count AS BIGINT) AS row_count, CAST(u.null_count AS BIGINT) AS null_count
FROM t JOIN u ON t.column_name = u.column_name, s
