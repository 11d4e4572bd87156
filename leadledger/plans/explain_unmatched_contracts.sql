-- Statement rows that find no lead, with the first reason that holds.
WITH l AS (
  SELECT *, CAST(timezone('UTC', sent_at) AS DATE) AS sday, bank_code IN ('tier_bank', 'tier_bank_ho') AS tier,
    CASE WHEN json_valid(other) THEN json_extract_string(other, '$.id_card_number') END AS nid,
    was_sent AND send_info IS NOT NULL AND coalesce(CASE WHEN json_valid(pre_scoring_data) THEN json_extract_string(pre_scoring_data, '$.is_qualified') END = 'true', false) AS eligible
  FROM leads
),
loans AS (
  SELECT *, TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT) AS sid, TRY_CAST(substr(sent_date, 1, 10) AS DATE) AS sday
  FROM (SELECT DISTINCT * FROM loan_disbursals)
),
latest AS (
  SELECT phone_number, nid FROM (
    SELECT *, max(sday) OVER (PARTITION BY phone_number) AS last FROM l WHERE tier AND eligible AND phone_number IS NOT NULL AND sent_at IS NOT NULL
  ) WHERE sday = last
),
contracts AS (SELECT DISTINCT *, trim(phone_number) AS phone, trim(national_id) AS person FROM product_statement),
lost AS (
  SELECT * FROM contracts c
  WHERE NOT EXISTS (SELECT 1 FROM latest x WHERE x.phone_number = c.phone)
    AND NOT EXISTS (SELECT 1 FROM latest x WHERE x.nid = c.person AND c.person <> '')
),
related AS (
  SELECT lost.contract_no, l.* FROM lost JOIN l ON l.phone_number = lost.phone AND lost.phone <> ''
  UNION ALL
  SELECT lost.contract_no, l.* FROM lost JOIN l ON l.nid = lost.person AND lost.person <> ''
),
proof AS (
  SELECT contract_no, bool_or(tier AND eligible) AS superseded, bool_or(tier AND sent_at IS NOT NULL) AS sent, bool_or(tier) AS own FROM related GROUP BY 1
)
SELECT 'pct_lender' AS lender, s.statement_month, s.contract_no, TRY_CAST(s.commission AS DECIMAL(20,2)) AS fee,
  CASE WHEN l.bank_code = 'pct_lender' AND l.sent_at IS NOT NULL THEN 'other_send_day' WHEN l.bank_code = 'pct_lender' THEN 'not_sent'
       WHEN l.lead_id IS NOT NULL THEN 'other_partner' ELSE 'unknown' END AS reason
FROM loans s LEFT JOIN l ON l.lead_id = s.sid
WHERE NOT coalesce(l.bank_code = 'pct_lender' AND l.sday = s.sday, false)
UNION ALL
SELECT 'tier_bank', lost.statement_month, lost.contract_no, TRY_CAST(lost.introducer_fee AS DECIMAL(20,2)),
  CASE WHEN superseded THEN 'superseded' WHEN sent THEN 'not_eligible' WHEN own THEN 'not_sent' WHEN proof.contract_no IS NOT NULL THEN 'other_partner' ELSE 'unknown' END
FROM lost LEFT JOIN proof ON proof.contract_no = lost.contract_no
