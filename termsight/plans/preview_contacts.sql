SELECT * FROM {{_distinct_contacts}} ORDER BY contact_id LIMIT 5
