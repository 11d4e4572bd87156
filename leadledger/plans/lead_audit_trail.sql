-- Every event that any system recorded about a lead.
WITH tiered AS (
WITH s AS (SELECT DISTINCT * FROM product_statement),
sk AS (SELECT *, trim(phone_number) AS ph, CASE WHEN trim(national_id) <> '' THEN trim(national_id) END AS snid FROM s),
el AS (
  SELECT lead_id, phone_number, CAST(timezone('UTC', sent_at) AS DATE) AS sent_day, bound_code, score, CASE WHEN json_valid(other) THEN json_extract_string(other, '$.id_card_number') END AS nid
  FROM leads WHERE bank_code IN ('tier_bank', 'tier_bank_ho') AND was_sent AND send_info IS NOT NULL
    AND phone_number IS NOT NULL AND sent_at IS NOT NULL AND coalesce(CASE WHEN json_valid(pre_scoring_data) THEN json_extract_string(pre_scoring_data, '$.is_qualified') END = 'true', false)
),
ll AS (SELECT * FROM (SELECT *, max(sent_day) OVER (PARTITION BY phone_number) AS m FROM el) x WHERE sent_day = m),
t1 AS (SELECT sk.contract_no, max(ll.lead_id) AS lead_id FROM sk JOIN ll ON sk.ph = ll.phone_number GROUP BY sk.contract_no),
t2 AS (
  SELECT sk.contract_no, max(ll.lead_id) AS lead_id FROM sk JOIN ll ON sk.snid = ll.nid
  WHERE sk.contract_no NOT IN (SELECT contract_no FROM t1) GROUP BY sk.contract_no
),
m AS (
  SELECT sk.*, coalesce(t1.lead_id, t2.lead_id) AS lid,
    CASE WHEN t1.lead_id IS NOT NULL THEN 'phone' WHEN t2.lead_id IS NOT NULL THEN 'nid' ELSE 'none' END AS match_tier
  FROM sk LEFT JOIN t1 ON sk.contract_no = t1.contract_no LEFT JOIN t2 ON sk.contract_no = t2.contract_no
),
f AS (
  SELECT m.*, l2.bound_code AS lb, l2.bank_code AS lbank, l2.score AS lscore, l2.created_at AS lcreated,
    CAST(CASE WHEN product_type = 'CC' THEN 495000
    WHEN product_type = 'UPL' AND score_band = 'B03' THEN 1000000
    WHEN product_type = 'UPL' AND score_band = 'B04' AND TRY_CAST(m.loan_amount AS DECIMAL(20,2)) <= 43000000 THEN 1400000
    WHEN product_type = 'UPL' AND score_band = 'B04' AND TRY_CAST(m.loan_amount AS DECIMAL(20,2)) > 43000000 THEN 1600000
    WHEN product_type = 'UPL' AND score_band = 'B05' AND TRY_CAST(m.loan_amount AS DECIMAL(20,2)) <= 65000000 THEN 1800000
    WHEN product_type = 'UPL' AND score_band = 'B05' AND TRY_CAST(m.loan_amount AS DECIMAL(20,2)) > 65000000 THEN 2000000
    ELSE 0 END AS DECIMAL(20,2)) AS gross_fee
  FROM m LEFT JOIN leads l2 ON m.lid = l2.lead_id
),
ledger AS (
  SELECT contract_no, product_type, lid AS lead_id, match_tier, score_band, gross_fee, CAST(round_even(gross_fee / 1.1, 2) AS DECIMAL(20,2)) AS net_fee,
    TRY_CAST(introducer_fee AS DECIMAL(20,2)) AS introducer_fee, CAST(gross_fee - TRY_CAST(introducer_fee AS DECIMAL(20,2)) AS DECIMAL(20,2)) AS variance,
    CASE WHEN lid IS NULL THEN 'lead_not_found'
         WHEN (CASE WHEN split_part(lb, ' ', 1) = 'CC' THEN 'CC' ELSE 'UPL' END) = product_type THEN 'direct_sale'
         ELSE 'cross_sale' END AS sale_type,
    lb, lbank, lscore, lcreated
  FROM f
)
SELECT contract_no, product_type, lead_id, match_tier, score_band, gross_fee, net_fee, introducer_fee, variance, sale_type
FROM ledger
),
by_id AS (
  SELECT lead_id, created_at AS event_at, 'created' AS event, NULL AS ref FROM leads
  UNION ALL SELECT lead_id, sent_at, 'sent', NULL FROM leads
  UNION ALL SELECT lead_id, created_at, 'registered', CAST(registration_id AS VARCHAR) FROM registrations
  UNION ALL SELECT TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT), timezone('UTC', CAST(month AS TIMESTAMP)), 'verdict', upper(trim("qualify")) FROM lead_feedback
  UNION ALL SELECT TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT), timezone('UTC', CAST(TRY_CAST(disbursed_date AS DATE) AS TIMESTAMP)), 'disbursed', contract_no FROM loan_disbursals
  UNION ALL SELECT TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT), disbursed_date, 'disbursed', NULL FROM disbursal_statement
  UNION ALL SELECT t.lead_id, timezone('UTC', CAST(p.disbursed_date AS TIMESTAMP)), 'disbursed', t.contract_no FROM tiered t JOIN product_statement p USING (contract_no)
),
by_telco AS (
  SELECT TRY_CAST(CASE WHEN json_valid(downstream_param) THEN json_extract_string(downstream_param, '$.lead_id') END AS BIGINT) AS telco_lead_id, created_at, id
  FROM gateway_requests WHERE request_type = 'forward_lead'
),
by_token AS (
  SELECT lead_unique_token AS token, lead_created_at AS event_at, 'applied' AS event, CAST(application_id AS VARCHAR) AS ref FROM applications
  UNION ALL SELECT lead_unique_token, signed_at, 'signed', CAST(application_id AS VARCHAR) FROM esignatures WHERE status = 'signed'
  UNION ALL SELECT lead_unique_token, issued_at, 'issued', card_no FROM cards
  UNION ALL SELECT lead_unique_token, active_at, 'activated', card_no FROM cards
  UNION ALL SELECT a.lead_unique_token, o.created_at, 'offered', CAST(o.offer_id AS VARCHAR) FROM offers o JOIN applications a USING (application_id)
  UNION ALL SELECT a.lead_unique_token, p.created_at, 'pushed', p.type FROM pushes p JOIN applications a USING (application_id)
)
SELECT DISTINCT * FROM (
  SELECT b.* FROM by_id b WHERE b.lead_id IN (SELECT lead_id FROM leads)
  UNION ALL SELECT l.lead_id, g.created_at, 'forwarded', CAST(g.id AS VARCHAR) FROM by_telco g JOIN leads l ON l.telco_lead_id = g.telco_lead_id
  UNION ALL SELECT l.lead_id, b.event_at, b.event, b.ref FROM by_token b JOIN leads l ON l.unique_token = b.token
) WHERE event_at IS NOT NULL
