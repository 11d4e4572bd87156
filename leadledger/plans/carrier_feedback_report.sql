-- Carrier B's report for the close month: verdict, previous verdict and disbursal.
WITH period AS (SELECT CAST(date_trunc('month', max(timezone('UTC', created_at))) AS DATE) AS p FROM leads),
f AS (SELECT DISTINCT lead_feedback.* FROM lead_feedback, period WHERE month = period.p AND telco = 'telco_b'),
ranges AS (
WITH l AS (
  SELECT lead_id, score, telco_code, CASE WHEN json_valid(other) THEN json_extract_string(other, '$.sender') END AS sender, CASE WHEN json_valid(other) THEN json_extract_string(other, '$.channel') END AS channel,
    CASE WHEN score = 650 AND telco_code = 'telco_a' THEN 'MULTI02' ELSE bound_code END AS bound_code
  FROM leads WHERE bank_code = 'multi_lender'
),
g AS (
  SELECT *, CASE WHEN sender IN ('web_a', 'web_b') THEN 'WEB'
    WHEN (sender = 'sms' OR (sender IS NULL AND channel IS NULL) OR (sender IS DISTINCT FROM 'cold_call' AND channel = 'sms'))
         AND telco_code = 'telco_b' THEN 'CARRIER_B'
    WHEN (sender = 'sms' OR (sender IS NULL AND channel IS NULL) OR (sender IS DISTINCT FROM 'cold_call' AND channel = 'sms'))
         AND telco_code = 'telco_a' THEN 'CARRIER_A'
    ELSE 'other' END AS sender_group
  FROM l
)
SELECT lead_id, bound_code, sender_group,
  coalesce(CASE sender_group
    WHEN 'CARRIER_A' THEN CASE WHEN score BETWEEN 601 AND 630 THEN '[601-630]' WHEN score BETWEEN 631 AND 649 THEN '[631-649]'
                               WHEN score >= 650 THEN '[650+]' END
    WHEN 'WEB' THEN CASE WHEN score BETWEEN 581 AND 599 THEN '[581-600]' WHEN score BETWEEN 600 AND 629 THEN '[600-629]'
                         WHEN score >= 630 THEN '[630+]' WHEN bound_code = 'MULTI00' THEN 'no_score' END
    WHEN 'CARRIER_B' THEN CASE bound_code WHEN 'MULTI01' THEN '[600-629]' WHEN 'MULTI02' THEN '[630+]' END
  END, 'other') AS score_range,
  CASE right(bound_code, 2) WHEN '00' THEN 'No Score' WHEN '01' THEN 'Medium' WHEN '02' THEN 'High score'
       WHEN '03' THEN 'Low' ELSE 'other' END AS risk_group
FROM g
),
k AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(trim(f.lead_id), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(f.lead_id), '\.0$', '') AS BIGINT) END AS lid FROM f),
j AS (
  SELECT k.*, CAST(timezone('UTC', l.sent_at) AS DATE) AS received_date, r.score_range
  FROM k LEFT JOIN leads l ON k.lid = l.lead_id LEFT JOIN ranges r ON k.lid = r.lead_id
),
pm AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(trim(lead_id), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT) END AS lid, month, max(CASE WHEN upper(trim("qualify")) IN ('Y', 'N') THEN upper(trim("qualify")) END) AS v FROM lead_feedback, period
  WHERE month < period.p GROUP BY 1, 2
),
prev AS (
  SELECT lid, v AS old_qualified FROM (
    SELECT *, row_number() OVER (PARTITION BY lid ORDER BY month DESC) AS rn FROM pm WHERE lid IS NOT NULL
  ) x WHERE rn = 1
),
ds AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(trim(lead_id), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT) END AS lid, TRY_CAST(loan_amount AS DECIMAL(20,2)) AS amt,
    disbursed_date AS dd
  FROM disbursal_statement, period WHERE statement_month = period.p
),
d1 AS (
  SELECT lid, dd, amt FROM (
    SELECT *, row_number() OVER (PARTITION BY lid ORDER BY dd DESC NULLS LAST, amt DESC NULLS LAST) AS rn FROM ds WHERE lid IS NOT NULL
  ) x WHERE rn = 1
)
SELECT last_day(period.p) AS report_date, CAST(j.lid AS VARCHAR) AS phone_number, j.received_date, j.score_range,
  CASE WHEN d1.lid IS NOT NULL THEN 'Y' ELSE upper(trim(j."qualify")) END AS qualified,
  prev.old_qualified, j.reason, CASE WHEN d1.lid IS NOT NULL THEN 'disbursed' END AS change_reason,
  j.lid AS lead_id, d1.amt AS loan_amount, CAST(timezone('UTC', d1.dd) AS DATE) AS disbursed_date
FROM j CROSS JOIN period LEFT JOIN prev ON j.lid = prev.lid LEFT JOIN d1 ON j.lid = d1.lid
