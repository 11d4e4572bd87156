-- Disbursal rows inside their sheet's attribution window.
WITH d AS (SELECT *, CASE WHEN sheet = 'sms' THEN CAST(round_even(no_of_days, 0) AS INT) WHEN sheet = 'noscore' THEN CAST(trunc(no_of_days) AS INT) END AS days FROM disbursal_statement)
SELECT lead_id, phone_number, days, TRY_CAST(loan_amount AS DECIMAL(20,2)) AS loan_amount, disbursed_date,
  TRY_CAST(fee_non_vat AS DECIMAL(20,2)) AS fee_non_vat, sheet, statement_month
FROM d WHERE ((sheet = 'sms' AND days <= 90) OR (sheet = 'noscore' AND days <= 60))
