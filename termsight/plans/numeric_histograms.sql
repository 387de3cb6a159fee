WITH v AS (
  UNPIVOT (SELECT CAST(age AS DOUBLE) AS age, CAST(duration AS DOUBLE) AS duration, CAST(campaign AS DOUBLE) AS campaign,
                  CAST(previous AS DOUBLE) AS previous, emp_var_rate, cons_price_idx, cons_conf_idx, euribor3m, nr_employed,
                  CAST(CASE y WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS DOUBLE) AS y
           FROM {{_distinct_contacts}})
  ON COLUMNS(*) INTO NAME s VALUE x
),
raw AS (SELECT s, min(x) AS mn, max(x) AS mx FROM v WHERE x IS NOT NULL GROUP BY s),
ranges AS (SELECT s, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM raw),
counts AS (
  SELECT v.s, CAST(least(floor((x - lo) * 20.0 / (hi - lo)), 19) AS INTEGER) AS bin, count(*) AS n
  FROM v JOIN ranges r ON v.s = r.s WHERE x IS NOT NULL GROUP BY ALL
),
bins AS (SELECT r.s, b.bin, r.lo + b.bin * (r.hi - r.lo) / 20.0 AS bin_lo, r.lo + (b.bin + 1) * (r.hi - r.lo) / 20.0 AS bin_hi
         FROM ranges r, (SELECT CAST(range AS INTEGER) AS bin FROM range(20)) b)
SELECT bins.s AS column_name, bins.bin, bin_lo, bin_hi, CAST(coalesce(n, 0) AS BIGINT) AS n
FROM bins LEFT JOIN counts ON bins.s = counts.s AND bins.bin = counts.bin
