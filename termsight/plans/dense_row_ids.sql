SELECT contact_id, CAST(row_number() OVER (ORDER BY contact_id) - 1 AS BIGINT) AS row_id
FROM {{_distinct_contacts}}
