SELECT contact_id,
       CASE WHEN age IS NOT NULL AND age <= 102 THEN 1
            WHEN duration > 102 AND duration <= 180 THEN 2
            WHEN duration > 180 AND duration <= 319 THEN 3
            WHEN duration > 319 AND duration <= 645 THEN 4
            WHEN duration > 645 THEN 5
            ELSE duration END AS duration_code
FROM {{_distinct_contacts}}
