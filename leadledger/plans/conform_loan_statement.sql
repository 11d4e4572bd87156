-- The percentage lender's statement rows in a typed schema, with a validity flag.
WITH c AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(trim(lead_id), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT) END AS lead_id, CAST(TRY_STRPTIME(sent_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS sent_day,
    address, TRY_CAST(loan_amount AS DECIMAL(20,2)) AS loan_amount, TRY_CAST(commission AS DECIMAL(20,2)) AS commission, product_name,
    CAST(TRY_STRPTIME(disbursed_date, '%Y-%m-%d') AS DATE) AS disbursed_date, contract_no, statement_month
  FROM loan_disbursals
)
SELECT lead_id, sent_day, CAST(date_trunc('month', sent_day) AS DATE) AS batch_month, address, loan_amount, commission,
  product_name, disbursed_date, CAST(date_trunc('month', disbursed_date) AS DATE) AS disbursed_month, contract_no, statement_month,
  lead_id IS NOT NULL AND sent_day IS NOT NULL AND disbursed_date IS NOT NULL AND loan_amount IS NOT NULL AS is_valid
FROM c
