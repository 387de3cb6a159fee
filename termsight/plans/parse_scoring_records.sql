WITH r AS (SELECT DISTINCT request_id, received_at, body FROM scoring_requests),
ok AS (SELECT * FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT')
SELECT request_id, received_at,
       CAST(json_extract(body, '$."age"') AS DOUBLE) AS age,
       CAST(json_extract(body, '$."emp.var.rate"') AS DOUBLE) AS emp_var_rate,
       CAST(json_extract(body, '$."cons.conf.idx"') AS DOUBLE) AS cons_conf_idx,
       CAST(json_extract(body, '$."euribor3m"') AS DOUBLE) AS euribor3m,
       CAST(json_extract(body, '$."nr.employed"') AS DOUBLE) AS nr_employed,
       CAST(json_extract(body, '$."campaign"') AS DOUBLE) AS campaign,
       CAST(json_extract(body, '$."pdays"') AS DOUBLE) AS pdays,
       CAST(json_extract(body, '$."cons.price.idx"') AS DOUBLE) AS cons_price_idx,
       CAST(json_extract(body, '$."default"') AS DOUBLE) AS credit_default,
       CAST(json_extract(body, '$."housing"') AS DOUBLE) AS housing,
       CAST(json_extract(body, '$."loan"') AS DOUBLE) AS loan,
       CAST(json_extract(body, '$."contact"') AS DOUBLE) AS contact,
       CAST(json_extract(body, '$."previous"') AS DOUBLE) AS previous,
       CAST(json_extract(body, '$."poutcome"') AS DOUBLE) AS poutcome,
       CAST(json_extract(body, '$."marital_te"') AS DOUBLE) AS marital_te,
       CAST(json_extract(body, '$."education_te"') AS DOUBLE) AS education_te,
       CAST(json_extract(body, '$."job_te"') AS DOUBLE) AS job_te,
       CAST(json_extract(body, '$."month_sin"') AS DOUBLE) AS month_sin,
       CAST(json_extract(body, '$."month_cos"') AS DOUBLE) AS month_cos,
       CAST(json_extract(body, '$."day_sin"') AS DOUBLE) AS day_sin,
       CAST(json_extract(body, '$."day_cos"') AS DOUBLE) AS day_cos
FROM ok
WHERE coalesce(json_type(body, '$."age"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."emp.var.rate"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."cons.conf.idx"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."euribor3m"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."nr.employed"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."campaign"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."pdays"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."cons.price.idx"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."default"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."housing"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."loan"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."contact"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."previous"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."poutcome"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."marital_te"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."education_te"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."job_te"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."month_sin"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."month_cos"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."day_sin"') IN ('DOUBLE','BIGINT','UBIGINT'), false) AND coalesce(json_type(body, '$."day_cos"') IN ('DOUBLE','BIGINT','UBIGINT'), false)
