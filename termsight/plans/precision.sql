SELECT CASE WHEN count(*) FILTER (WHERE prediction = 1) > 0
            THEN count(*) FILTER (WHERE label = 1 AND prediction = 1) / count(*) FILTER (WHERE prediction = 1) ELSE 0.0 END AS precision
FROM {{_rate_scored}}
