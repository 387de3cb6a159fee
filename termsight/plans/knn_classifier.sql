SELECT contact_id, avg(CAST(cy AS DOUBLE)) AS score,
       CASE WHEN avg(CAST(cy AS DOUBLE)) > 0.5 THEN 1 ELSE 0 END AS prediction
FROM {{_nearest_neighbours}} GROUP BY contact_id
