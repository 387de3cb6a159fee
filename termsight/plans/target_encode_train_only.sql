WITH p AS (SELECT * FROM {{_prepared}}),
j AS (SELECT job AS value, avg(y) AS te FROM p WHERE split = 'train' AND job IS NOT NULL GROUP BY job),
m AS (SELECT marital AS value, avg(y) AS te FROM p WHERE split = 'train' AND marital IS NOT NULL GROUP BY marital),
e AS (SELECT education AS value, avg(y) AS te FROM p WHERE split = 'train' AND education IS NOT NULL GROUP BY education)
SELECT p.contact_id, p.split, j.te AS job_te, m.te AS marital_te, e.te AS education_te
FROM p LEFT JOIN j ON p.job = j.value LEFT JOIN m ON p.marital = m.value LEFT JOIN e ON p.education = e.value
