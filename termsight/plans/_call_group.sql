CASE WHEN campaign > 1 AND campaign <= 56
       THEN '(' || CAST(1 + (campaign - 2) // 5 * 5 AS VARCHAR) || ', ' || CAST(6 + (campaign - 2) // 5 * 5 AS VARCHAR) || ']'
END
