WITH d AS (
  SELECT min(contact_id) AS contact_id, arg_min(campaign_id, contact_id) AS campaign_id, y
  FROM campaign_contacts
  GROUP BY age, job, marital, education, credit_default, housing, loan, contact, month, day_of_week,
           duration, campaign, pdays, previous, poutcome, emp_var_rate, cons_price_idx, cons_conf_idx,
           euribor3m, nr_employed, y
),
per AS (
  SELECT campaign_id, count(*) AS contacts, count(*) FILTER (WHERE y = 'yes') AS n_yes FROM d GROUP BY campaign_id
),
j AS (
  SELECT c.campaign_id, c.campaign_code, c.product,
         CAST(coalesce(p.contacts, 0) AS BIGINT) AS contacts, CAST(coalesce(p.n_yes, 0) AS BIGINT) AS n_yes
  FROM campaigns c LEFT JOIN per p ON c.campaign_id = p.campaign_id
)
SELECT campaign_id, campaign_code, product, contacts, n_yes,
       CASE WHEN contacts > 0 THEN n_yes / contacts END AS conversion_rate,
       CAST(row_number() OVER (ORDER BY CASE WHEN contacts > 0 THEN n_yes / contacts END DESC NULLS LAST,
                                        campaign_id) AS INTEGER) AS rank
FROM j
