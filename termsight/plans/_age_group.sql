CASE WHEN age > 15 AND age <= 20 THEN '(15, 20]'
     WHEN age > 20 AND age <= 100
       THEN '(' || CAST((age - 1) // 10 * 10 AS VARCHAR) || ', ' || CAST((age - 1) // 10 * 10 + 10 AS VARCHAR) || ']'
END
