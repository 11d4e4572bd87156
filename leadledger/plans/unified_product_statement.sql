-- The tiered bank's loans and cards in one statement schema.
WITH u AS (
  SELECT *, CASE WHEN product_type = 'CC' THEN CAST(495000 AS DECIMAL(20,2)) ELSE TRY_CAST(introducer_fee AS DECIMAL(20,2)) END AS g
  FROM product_statement
)
SELECT contract_no, product_type, product_detail, trim(phone_number) AS phone_number, trim(customer_name) AS customer_name,
  CASE WHEN trim(national_id) <> '' THEN trim(national_id) END AS national_id, score_band, disbursed_date,
  CASE WHEN product_type = 'UPL' THEN TRY_CAST(loan_amount AS DECIMAL(20,2)) WHEN product_type = 'CC' THEN -TRY_CAST(card_limit AS DECIMAL(20,2)) END AS amount,
  g AS gross_fee, CAST(round_even(g / 1.1, 2) AS DECIMAL(20,2)) AS net_fee, statement_month
FROM u
