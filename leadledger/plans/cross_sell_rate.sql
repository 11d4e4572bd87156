-- Share of each month's statement rows belonging to people with more than one contract.
WITH d AS (SELECT DISTINCT * FROM product_statement),
k AS (SELECT statement_month, CASE WHEN trim(phone_number) <> '' THEN trim(phone_number) END AS p, CASE WHEN trim(national_id) <> '' THEN trim(national_id) END AS n FROM d),
g AS (SELECT statement_month, p, n, count(*) AS size FROM k WHERE p IS NOT NULL OR n IS NOT NULL GROUP BY statement_month, p, n),
rep AS (SELECT statement_month, sum(size) FILTER (WHERE size > 1) AS repeat_rows FROM g GROUP BY statement_month),
a AS (SELECT statement_month, count(*) AS all_rows FROM k GROUP BY statement_month)
SELECT a.statement_month, all_rows, CAST(coalesce(repeat_rows, 0) AS BIGINT) AS repeat_rows,
  CAST(CASE WHEN all_rows > 0 THEN round_even(CAST(coalesce(repeat_rows, 0) AS DECIMAL(20,0)) / 2 / all_rows * 100, 4) END AS DECIMAL(12,4)) AS rate
FROM a LEFT JOIN rep ON a.statement_month = rep.statement_month
