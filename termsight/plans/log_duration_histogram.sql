WITH v AS (SELECT ln(CAST(duration AS DOUBLE) + 1.0) AS x FROM {{_distinct_contacts}} WHERE duration >= 0),
raw AS (SELECT min(x) AS mn, max(x) AS mx FROM v),
ranges AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM raw WHERE mn IS NOT NULL),
counts AS (SELECT CAST(least(floor((x - lo) * 10.0 / (hi - lo)), 9) AS INTEGER) AS bin, count(*) AS n FROM v, ranges GROUP BY ALL),
bins AS (SELECT b.bin, r.lo + b.bin * (r.hi - r.lo) / 10.0 AS bin_lo, r.lo + (b.bin + 1) * (r.hi - r.lo) / 10.0 AS bin_hi
         FROM ranges r, (SELECT CAST(range AS INTEGER) AS bin FROM range(10)) b)
SELECT bins.bin, bin_lo, bin_hi, CAST(coalesce(n, 0) AS BIGINT) AS n FROM bins LEFT JOIN counts ON bins.bin = counts.bin
