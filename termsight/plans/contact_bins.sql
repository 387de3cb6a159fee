SELECT contact_id, {{_age_group}} AS age_grp, {{_call_group}} AS no_calls
FROM {{_distinct_contacts}}
