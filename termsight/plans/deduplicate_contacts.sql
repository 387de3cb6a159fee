SELECT * FROM {{_distinct_contacts}}
