-- Multi-channel ledger per score range with a total row.
WITH period AS (SELECT CAST(date_trunc('month', max(timezone('UTC', created_at))) AS DATE) AS p FROM leads),
fb AS (
  SELECT 'lead' AS source, CASE WHEN regexp_full_match(regexp_replace(trim(lead_id), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT) END AS lid, CAST(NULL AS DECIMAL(20,2)) AS loan_amount,
    CAST(NULL AS DECIMAL(20,2)) AS sfee, CAST(NULL AS TIMESTAMPTZ) AS disbursed_at
  FROM (SELECT DISTINCT f.* FROM lead_feedback f, period WHERE f.month = period.p) x
  WHERE telco = 'telco_a' AND upper(trim("qualify")) = 'Y'
),
ds AS (
  SELECT 'disbursal' AS source, CASE WHEN regexp_full_match(regexp_replace(trim(lead_id), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT) END AS lid, TRY_CAST(loan_amount AS DECIMAL(20,2)) AS loan_amount,
    TRY_CAST(fee_non_vat AS DECIMAL(20,2)) AS sfee, disbursed_date AS disbursed_at
  FROM (SELECT DISTINCT d.*, CASE WHEN sheet = 'sms' THEN CAST(round_even(no_of_days, 0) AS INT) WHEN sheet = 'noscore' THEN CAST(trunc(no_of_days) AS INT) END AS days FROM disbursal_statement d, period WHERE d.statement_month = period.p) x
  WHERE ((sheet = 'sms' AND days <= 90) OR (sheet = 'noscore' AND days <= 60))
),
r AS (SELECT * FROM fb UNION ALL SELECT * FROM ds),
l AS (SELECT lead_id, telco_code, CASE WHEN json_valid(other) THEN json_extract_string(other, '$.sender') END AS sender, score, bound_code FROM leads WHERE bank_code = 'multi_lender'),
j AS (
  SELECT r.source, l.lead_id, l.telco_code, l.sender, r.loan_amount, r.sfee, r.disbursed_at,
    CASE WHEN l.sender IN ('web_a', 'web_b') THEN
           CASE WHEN l.score BETWEEN 581 AND 599 THEN '[581-600]' WHEN l.score BETWEEN 600 AND 629 THEN '[600-629]'
                WHEN l.score >= 630 THEN '[630+]' ELSE 'no_score' END
         ELSE CASE l.bound_code WHEN 'MULTI01' THEN '[600-629]' WHEN 'MULTI02' THEN '[630+]' ELSE 'other' END
    END AS score_range
  FROM r LEFT JOIN l ON r.lid = l.lead_id
),
k AS (
  SELECT *, CAST(CASE WHEN source = 'disbursal' THEN sfee
      WHEN sender IN ('web_a', 'web_b') THEN CASE score_range WHEN '[581-600]' THEN 140000 WHEN '[600-629]' THEN 168000
                                                              WHEN '[630+]' THEN 168000 ELSE 0 END
      ELSE CASE score_range WHEN '[600-629]' THEN 184000 WHEN '[630+]' THEN 280000 ELSE 0 END END AS DECIMAL(20,2)) AS fee
  FROM j
),
ledger AS (
  SELECT source, lead_id, telco_code, sender, score_range, loan_amount, fee,
    CAST(round_even(fee * 1.1, 0) AS DECIMAL(20,2)) AS fee_with_vat, disbursed_at
  FROM k
),
s AS (
  SELECT score_range, count(*) AS total_leads, count(*) AS qualified_leads,
    CAST(sum(loan_amount) AS DECIMAL(20,2)) AS loan_amount, CAST(coalesce(sum(fee), 0) AS DECIMAL(20,2)) AS fee_non_vat
  FROM ledger GROUP BY score_range
  UNION ALL
  SELECT 'TOTAL', count(*), count(*), CAST(sum(loan_amount) AS DECIMAL(20,2)), CAST(coalesce(sum(fee), 0) AS DECIMAL(20,2))
  FROM ledger
)
SELECT *, CAST(round_even(fee_non_vat * 1.1, 0) AS DECIMAL(20,2)) AS fee_with_vat FROM s
