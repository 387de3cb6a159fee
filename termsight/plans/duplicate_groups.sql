WITH g AS (
  SELECT contact_id,
         count(*) OVER w AS group_size,
         min(contact_id) OVER w AS first_contact_id
  FROM campaign_contacts
  WINDOW w AS (PARTITION BY age, job, marital, education, credit_default, housing, loan, contact, month,
               day_of_week, duration, campaign, pdays, previous, poutcome, emp_var_rate, cons_price_idx,
               cons_conf_idx, euribor3m, nr_employed, y)
)
SELECT contact_id, CAST(group_size AS BIGINT) AS group_size, first_contact_id FROM g WHERE group_size > 1
