-- Statement rows of every month matched to leads on (lead id, send day), residue kept.
WITH s AS (
  SELECT contract_no, CASE WHEN regexp_full_match(regexp_replace(trim(lead_id), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT) END AS sid, TRY_CAST(substr(sent_date, 1, 10) AS DATE) AS sday
  FROM (SELECT DISTINCT * FROM loan_disbursals) d
),
l AS (
  SELECT lead_id, phone_number, telco_code, CAST(timezone('UTC', sent_at) AS DATE) AS sday FROM leads
  WHERE bank_code = 'pct_lender' AND sent_at IS NOT NULL
)
SELECT s.contract_no, s.sid AS statement_lead_id, s.sday AS sent_day, l.lead_id, l.phone_number, l.telco_code,
  l.lead_id IS NOT NULL AS matched
FROM s LEFT JOIN l ON s.sid = l.lead_id AND s.sday = l.sday
