WITH d AS (
  SELECT arg_min(client_id, contact_id) AS client_id, arg_min(campaign_id, contact_id) AS campaign_id, y
  FROM campaign_contacts
  GROUP BY age, job, marital, education, credit_default, housing, loan, contact, month, day_of_week,
           duration, campaign, pdays, previous, poutcome, emp_var_rate, cons_price_idx, cons_conf_idx,
           euribor3m, nr_employed, y
),
c AS (
  SELECT client_id, CAST(count(DISTINCT campaign_id) AS INTEGER) AS campaigns_seen, count(*) AS n,
         count(*) FILTER (WHERE y = 'yes') AS k
  FROM d GROUP BY client_id
)
SELECT campaigns_seen, CAST(count(*) AS BIGINT) AS clients, CAST(sum(n) AS BIGINT) AS contacts,
       CAST(sum(k) AS BIGINT) AS n_yes, sum(k) / sum(n) AS conversion_rate
FROM c GROUP BY campaigns_seen
