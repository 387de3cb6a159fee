WITH once AS (SELECT DISTINCT contact_id, campaign_id, contacted_at, y FROM campaign_contacts),
days AS (
    SELECT campaign_id, CAST(contacted_at AT TIME ZONE 'UTC' AS DATE) AS call_date, count(*) AS contacts,
           count(*) FILTER (WHERE y = 'yes') AS subscribers
    FROM once GROUP BY ALL
)
SELECT d.campaign_id, call_date, contacts, subscribers,
       CAST(sum(contacts) OVER (PARTITION BY d.campaign_id ORDER BY call_date) AS BIGINT) AS contacts_to_date,
       sum(contacts) OVER (PARTITION BY d.campaign_id ORDER BY call_date) / nullif(greatest(planned_contacts, 0), 0) AS planned_share
FROM days d LEFT JOIN campaigns c ON d.campaign_id = c.campaign_id
