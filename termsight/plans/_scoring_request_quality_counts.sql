WITH r AS (SELECT DISTINCT request_id, received_at, channel, body FROM scoring_requests),
f AS (
  SELECT channel, date_trunc('week', received_at AT TIME ZONE 'UTC') AS week,
         NOT CASE WHEN json_valid(body) THEN coalesce(json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$."age"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."emp.var.rate"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."cons.conf.idx"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."euribor3m"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."nr.employed"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."campaign"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."pdays"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."cons.price.idx"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."default"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."housing"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."loan"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."contact"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."previous"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."poutcome"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."marital_te"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."education_te"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."job_te"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."month_sin"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."month_cos"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."day_sin"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."day_cos"') IN ('DOUBLE','BIGINT','UBIGINT'), false), false) ELSE false END AS bad
  FROM r
)
SELECT channel, week, CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS rejected,
       count(*) FILTER (WHERE bad) / count(*) AS rejected_share
FROM f GROUP BY channel, week
