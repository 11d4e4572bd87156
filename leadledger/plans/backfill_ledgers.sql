-- The percentage-fee ledger of every statement month, with its period.
WITH ledger AS (
WITH period AS (SELECT CAST(date_trunc('month', max(timezone('UTC', created_at))) AS DATE) AS p FROM leads),
stmt AS (
  SELECT DISTINCT d.* FROM loan_disbursals d
),
s AS (
  SELECT contract_no, product_name, statement_month,
    CASE WHEN regexp_full_match(regexp_replace(trim(lead_id), '\.0$', ''), '[0-9]+')
         THEN TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT) END AS sid,
    TRY_CAST(substr(sent_date, 1, 10) AS DATE) AS sday,
    TRY_CAST(loan_amount AS DECIMAL(20,2)) AS loan_amount,
    TRY_CAST(commission AS DECIMAL(20,2)) AS commission,
    CASE product_name WHEN 'PL LG TS 37' THEN 'VT37' WHEN 'PL LG TS 47' THEN 'VT47'
         WHEN 'PL LG TS 60' THEN 'VT60' ELSE 'NO-SCORE' END AS product_band
  FROM stmt
),
l AS (
  SELECT lead_id, phone_number, CAST(timezone('UTC', sent_at) AS DATE) AS sday,
    coalesce(score, CASE WHEN regexp_full_match(substr(score_range, 1, 3), '-?[0-9]+')
                         THEN CAST(substr(score_range, 1, 3) AS INT) END) AS score_used
  FROM leads WHERE bank_code = 'pct_lender' AND sent_at IS NOT NULL
),
lb AS (
  SELECT *, CASE WHEN score_used IS NULL THEN NULL WHEN score_used < 0 THEN 'NO-SCORE'
                 WHEN score_used <= 549 THEN 're-check' WHEN score_used <= 585 THEN 'VT60'
                 WHEN score_used <= 625 THEN 'VT47' ELSE 'VT37' END AS band
  FROM l
),
latest AS (
  SELECT phone_number, lead_id, band FROM (
    SELECT *, row_number() OVER (PARTITION BY phone_number ORDER BY sday DESC, lead_id DESC) AS rn
    FROM lb WHERE phone_number IS NOT NULL
  ) WHERE rn = 1
),
m AS (
  SELECT s.*, lb.lead_id AS mlid, lb.phone_number AS mphone, lb.band AS mband
  FROM s LEFT JOIN lb ON s.sid = lb.lead_id AND s.sday = lb.sday
),
r AS (
  SELECT m.*, lp.lead_id AS rlid, lp.band AS rband
  FROM m LEFT JOIN latest lp
    ON m.mphone = lp.phone_number AND m.mlid IS NOT NULL AND m.mband IS DISTINCT FROM m.product_band
),
f AS (
  SELECT contract_no, statement_month,
    CASE WHEN rlid IS NOT NULL THEN rlid ELSE mlid END AS lead_id,
    mphone AS phone_number,
    CASE WHEN rlid IS NOT NULL THEN rband ELSE mband END AS band,
    product_band, loan_amount, commission,
    CASE WHEN mlid IS NULL THEN 'unmatched' WHEN rlid IS NOT NULL THEN 'reattributed' ELSE 'matched' END AS status
  FROM r
),
g AS (
  SELECT *, CAST(CASE WHEN band = 'NO-SCORE' THEN 0.012 ELSE 0.05 END AS DECIMAL(9,6)) AS fee_rate FROM f
)
SELECT statement_month AS period, contract_no, lead_id, phone_number, band, product_band, loan_amount, commission, fee_rate,
  CAST(round_even(loan_amount * fee_rate, 2) AS DECIMAL(20,2)) AS recomputed_fee,
  CAST(round_even(loan_amount * fee_rate, 2) - commission AS DECIMAL(20,2)) AS variance,
  status
FROM g
)
SELECT period, contract_no, lead_id, band, fee_rate, recomputed_fee, variance, status FROM ledger
