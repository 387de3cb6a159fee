WITH clean AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM contact_csv_lines
),
h AS (
  SELECT file_name, min(line_no) AS header_no, regexp_replace(arg_min(text, line_no), '^\x{FEFF}', '') AS header
  FROM clean GROUP BY file_name
),
layout AS (
  SELECT file_name, header_no, header,
         list_transform(string_split(header, ';'),
           lambda f: CASE WHEN (CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"' THEN f[2:-2] ELSE f END) = 'default'
                     THEN 'credit_default'
                     ELSE replace(CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"' THEN f[2:-2] ELSE f END, '.', '_') END) AS names
  FROM h
),
r AS (
  SELECT c.file_name, c.line_no, string_split(c.text, ';') AS fl, l.names
  FROM clean c JOIN layout l ON c.file_name = l.file_name
  WHERE c.line_no <> l.header_no AND trim(c.text) <> '' AND regexp_replace(c.text, '^\x{FEFF}', '') <> l.header
),
f AS (
  SELECT file_name, line_no, len(fl) AS nf,
         list_transform(['age','job','marital','education','credit_default','housing','loan','contact','month',
                         'day_of_week','duration','campaign','pdays','previous','poutcome','emp_var_rate',
                         'cons_price_idx','cons_conf_idx','euribor3m','nr_employed','y'],
           lambda c: CASE WHEN length(fl[list_position(names, c)]) >= 2 AND fl[list_position(names, c)][1] = '"'
                          AND fl[list_position(names, c)][-1] = '"'
                     THEN fl[list_position(names, c)][2:-2] ELSE fl[list_position(names, c)] END) AS v,
         list_position(names, 'y') IS NOT NULL AND len(list_filter(names, lambda n: n IN ('age','job','marital','education','credit_default','housing','loan','contact','month',
                         'day_of_week','duration','campaign','pdays','previous','poutcome','emp_var_rate',
                         'cons_price_idx','cons_conf_idx','euribor3m','nr_employed','y'))) >= 21 AS complete_header
  FROM r
)
SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
       TRY_CAST(v[1] AS INTEGER) AS age, v[2] AS job, v[3] AS marital, v[4] AS education, v[5] AS credit_default,
       v[6] AS housing, v[7] AS loan, v[8] AS contact, v[9] AS month, v[10] AS day_of_week,
       TRY_CAST(v[11] AS INTEGER) AS duration, TRY_CAST(v[12] AS INTEGER) AS campaign, TRY_CAST(v[13] AS INTEGER) AS pdays,
       TRY_CAST(v[14] AS INTEGER) AS previous, v[15] AS poutcome,
       TRY_CAST(v[16] AS DOUBLE) AS emp_var_rate, TRY_CAST(v[17] AS DOUBLE) AS cons_price_idx,
       TRY_CAST(v[18] AS DOUBLE) AS cons_conf_idx, TRY_CAST(v[19] AS DOUBLE) AS euribor3m,
       TRY_CAST(v[20] AS DOUBLE) AS nr_employed, v[21] AS y
FROM f
WHERE complete_header AND nf = 21
  AND regexp_full_match(v[1], '[+-]?[0-9]+') AND TRY_CAST(v[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(v[11], '[+-]?[0-9]+') AND TRY_CAST(v[11] AS INTEGER) IS NOT NULL
  AND regexp_full_match(v[12], '[+-]?[0-9]+') AND TRY_CAST(v[12] AS INTEGER) IS NOT NULL
  AND regexp_full_match(v[13], '[+-]?[0-9]+') AND TRY_CAST(v[13] AS INTEGER) IS NOT NULL
  AND regexp_full_match(v[14], '[+-]?[0-9]+') AND TRY_CAST(v[14] AS INTEGER) IS NOT NULL
  AND regexp_full_match(v[16], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(v[17], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(v[18], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(v[19], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(v[20], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
