SELECT min(contact_id) AS contact_id, age, job, marital, education, credit_default, housing, loan,
       contact, month, day_of_week, duration, campaign, pdays, previous, poutcome,
       emp_var_rate, cons_price_idx, cons_conf_idx, euribor3m, nr_employed, y
FROM campaign_contacts
GROUP BY age, job, marital, education, credit_default, housing, loan, contact, month, day_of_week,
         duration, campaign, pdays, previous, poutcome, emp_var_rate, cons_price_idx, cons_conf_idx,
         euribor3m, nr_employed, y
