SELECT * EXCLUDE (job, marital, education) FROM {{_engineered}}
