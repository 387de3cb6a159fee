WITH s AS (SELECT score, sum(label) AS pos, count(*) - sum(label) AS neg FROM {{_rate_scored}} GROUP BY score),
c AS (
  SELECT score, pos, neg,
         sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         sum(pos) OVER () AS P
  FROM s
)
SELECT score AS threshold, tp / (tp + fp) AS precision, tp / P AS recall,
       CASE WHEN tp - pos + fp - neg > 0 THEN (tp - pos) / (tp - pos + fp - neg) ELSE 1.0 END AS prev_precision,
       (tp - pos) / P AS prev_recall
FROM c WHERE P > 0 AND tp - pos < P
