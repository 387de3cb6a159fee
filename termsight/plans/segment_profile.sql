WITH f AS (
  SELECT y, {{_age_group}} AS age_grp, {{_call_group}} AS no_calls, job, marital, education, contact, loan,
         housing, poutcome, month, day_of_week
  FROM {{_distinct_contacts}}
),
u AS (
  UNPIVOT f ON age_grp, no_calls, job, marital, education, contact, loan, housing, poutcome, month, day_of_week
  INTO NAME feature VALUE value
),
c AS (
  SELECT feature, value,
         CAST(count(*) FILTER (WHERE y = 'no') AS BIGINT) AS n_no,
         CAST(count(*) FILTER (WHERE y = 'yes') AS BIGINT) AS n_yes,
         CAST(count(*) AS BIGINT) AS n_total
  FROM u WHERE value IS NOT NULL GROUP BY feature, value
),
bins AS (
  SELECT * FROM (VALUES
    ('age_grp', '(15, 20]'), ('age_grp', '(20, 30]'), ('age_grp', '(30, 40]'), ('age_grp', '(40, 50]'),
    ('age_grp', '(50, 60]'), ('age_grp', '(60, 70]'), ('age_grp', '(70, 80]'), ('age_grp', '(80, 90]'),
    ('age_grp', '(90, 100]'),
    ('no_calls', '(1, 6]'), ('no_calls', '(6, 11]'), ('no_calls', '(11, 16]'), ('no_calls', '(16, 21]'),
    ('no_calls', '(21, 26]'), ('no_calls', '(26, 31]'), ('no_calls', '(31, 36]'), ('no_calls', '(36, 41]'),
    ('no_calls', '(41, 46]'), ('no_calls', '(46, 51]'), ('no_calls', '(51, 56]')) t(feature, value)
),
full_counts AS (
  SELECT * FROM c
  UNION ALL
  SELECT b.feature, b.value, 0, 0, 0 FROM bins b
  WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.feature = b.feature AND c.value = b.value)
)
SELECT feature, value, n_no, n_yes, n_total,
       CASE WHEN n_total > 0 THEN n_yes / n_total END AS conversion_rate,
       CAST(row_number() OVER (PARTITION BY feature
                               ORDER BY CASE WHEN n_total > 0 THEN n_yes / n_total END DESC NULLS LAST,
                                        value ASC) AS INTEGER) AS rank
FROM full_counts
