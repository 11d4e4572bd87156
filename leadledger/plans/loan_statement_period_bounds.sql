-- Billing period of each statement row, its bounds and prior months.
WITH d AS (SELECT DISTINCT * FROM loan_disbursals),
p AS (SELECT *, CAST(TRY_STRPTIME(disbursed_date, '%Y-%m-%d') AS DATE) AS dd FROM d)
SELECT contract_no, CAST(date_trunc('month', dd) AS DATE) AS period, last_day(dd) AS period_end,
  CAST(date_trunc('month', dd) - INTERVAL 1 MONTH AS DATE) AS prior_1, CAST(date_trunc('month', dd) - INTERVAL 2 MONTH AS DATE) AS prior_2,
  CAST(date_trunc('month', dd) AS DATE) = statement_month AS in_statement
FROM p WHERE dd IS NOT NULL
