SELECT contact_id,
       CASE WHEN duration <= 102 THEN 1 WHEN duration <= 180 THEN 2 WHEN duration <= 319 THEN 3
            WHEN duration <= 645 THEN 4 WHEN duration IS NOT NULL THEN 5 END AS duration_bin
FROM {{_distinct_contacts}}
