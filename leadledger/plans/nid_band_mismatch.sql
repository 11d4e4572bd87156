-- Matched contracts where our side and the bank's side disagree on national id or band.
WITH m AS (
WITH s AS (SELECT DISTINCT * FROM product_statement),
sk AS (
  SELECT contract_no, trim(phone_number) AS ph,
    CASE WHEN trim(national_id) <> '' THEN trim(national_id) END AS nid
  FROM s
),
l AS (
  SELECT lead_id, phone_number, CASE WHEN json_valid(other) THEN json_extract_string(other, '$.id_card_number') END AS nid, sent_at FROM leads
  WHERE bank_code IN ('tier_bank', 'tier_bank_ho') AND sent_at IS NOT NULL
),
t1 AS (SELECT sk.contract_no, 'phone' AS match_tier, l.lead_id, l.sent_at AS lead_sent_at FROM sk JOIN l ON sk.ph = l.phone_number),
r1 AS (SELECT * FROM sk WHERE contract_no NOT IN (SELECT contract_no FROM t1)),
t2 AS (SELECT r1.contract_no, 'nid' AS match_tier, l.lead_id, l.sent_at AS lead_sent_at FROM r1 JOIN l ON r1.nid = l.nid),
r2 AS (SELECT * FROM r1 WHERE contract_no NOT IN (SELECT contract_no FROM t2))
SELECT * FROM t1
UNION ALL SELECT * FROM t2
UNION ALL SELECT contract_no, 'none', CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMPTZ) FROM r2
),
s AS (SELECT DISTINCT contract_no, product_type, score_band, CASE WHEN trim(national_id) <> '' THEN trim(national_id) END AS their_nid FROM product_statement),
j AS (
  SELECT m.contract_no, m.lead_id, CASE WHEN json_valid(l.other) THEN json_extract_string(l.other, '$.id_card_number') END AS our_nid, s.their_nid,
    CASE WHEN split_part(l.bound_code, ' ', 1) = 'CC' THEN 'CC' ELSE string_split(l.bound_code, ' ')[-1] END AS our_band,
    CASE WHEN s.product_type = 'CC' THEN 'CC' ELSE s.score_band END AS their_band
  FROM m JOIN s ON m.contract_no = s.contract_no JOIN leads l ON m.lead_id = l.lead_id
  WHERE m.lead_id IS NOT NULL
)
SELECT *, our_nid IS DISTINCT FROM their_nid AS nid_differs, our_band IS DISTINCT FROM their_band AS band_differs
FROM j WHERE our_nid IS DISTINCT FROM their_nid OR our_band IS DISTINCT FROM their_band
