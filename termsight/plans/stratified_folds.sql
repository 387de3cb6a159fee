SELECT contact_id,
       CAST((row_number() OVER (PARTITION BY y ORDER BY md5('11:fold:' || CAST(contact_id AS VARCHAR)), contact_id) - 1) % 5
            AS INTEGER) AS fold
FROM {{_prepared}} WHERE split = 'train'
