SELECT CAST(r.row_count AS BIGINT) AS row_count,
       CAST(g.distinct_contacts AS BIGINT) AS distinct_contacts,
       CAST(r.row_count - g.distinct_contacts AS BIGINT) AS surplus,
       CAST(r.row_count - r.distinct_ids AS BIGINT) AS repeated_deliveries
FROM (SELECT count(*) AS row_count, count(DISTINCT contact_id) AS distinct_ids FROM campaign_contacts) r,
     (SELECT count(*) AS distinct_contacts FROM {{_distinct_contacts}}) g
