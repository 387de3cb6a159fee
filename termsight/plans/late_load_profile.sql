WITH once AS (
  SELECT contact_id, any_value(campaign_id) AS campaign_id,
         (epoch_us(any_value(loaded_at)) - epoch_us(any_value(contacted_at))) / 86400000000.0 AS delay_days
  FROM campaign_contacts GROUP BY contact_id
)
SELECT campaign_id, CAST(count(*) AS BIGINT) AS contacts,
       CAST(count(*) FILTER (WHERE delay_days > 10) AS BIGINT) AS late_contacts,
       max(delay_days) AS max_delay_days,
       count(*) FILTER (WHERE delay_days > 10) / count(*) AS late_share
FROM once GROUP BY campaign_id
