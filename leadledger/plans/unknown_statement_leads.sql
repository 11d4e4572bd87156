-- Partner rows citing lead ids our log does not hold for that partner.
WITH r AS (
  SELECT 'loan_disbursals' AS source, 'pct_lender' AS bank, lead_id AS raw_id, statement_month AS month
  FROM (SELECT DISTINCT * FROM loan_disbursals) a
  UNION ALL
  SELECT 'lead_feedback', 'multi_lender', lead_id, month FROM (SELECT DISTINCT * FROM lead_feedback) b
  UNION ALL
  SELECT 'disbursal_statement', 'multi_lender', lead_id, statement_month FROM (SELECT DISTINCT * FROM disbursal_statement) c
), c AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(trim(raw_id), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(raw_id), '\.0$', '') AS BIGINT) END AS lead_id FROM r)
SELECT source, raw_id, lead_id, month FROM c
WHERE NOT EXISTS (SELECT 1 FROM leads l WHERE l.lead_id = c.lead_id AND l.bank_code = c.bank)
