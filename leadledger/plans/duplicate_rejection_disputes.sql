-- Leads rejected as duplicates, with our last earlier send of the same person, or the fee to claim.
WITH m(old, new) AS (VALUES ('0120', '090'), ('0121', '093'), ('0122', '091'), ('0123', '094'), ('0124', '086'),
  ('0125', '096'), ('0126', '097'), ('0127', '098'), ('0128', '032'), ('0129', '033'), ('0130', '070'),
  ('0131', '079'), ('0132', '081'), ('0133', '088')),
n AS (
  SELECT l.*, CASE WHEN regexp_full_match(trim(phone_number), '[0-9]{11}') AND m.new IS NOT NULL THEN m.new || right(trim(phone_number), 7) ELSE trim(phone_number) END AS phone,
    CASE WHEN json_valid(other) THEN json_extract_string(other, '$.id_card_number') END AS nid,
    coalesce(CASE WHEN json_valid(other) THEN json_extract_string(other, '$.sender') END IN ('web_a', 'web_b'), false) AS web
  FROM leads l LEFT JOIN m ON substr(trim(phone_number), 1, 4) = m.old
),
shared AS (SELECT phone_number FROM leads WHERE sent_at IS NOT NULL GROUP BY phone_number HAVING count(*) > 1000),
own AS (
  SELECT *, phone IN (SELECT phone FROM n WHERE phone_number IN (SELECT phone_number FROM shared)) AS placeholder FROM n WHERE bank_code = 'multi_lender'
),
f AS (
  SELECT TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT) AS lid, month, bool_or(upper(trim(duplicate_data)) = 'Y') AS flagged,
    bool_or(upper(trim(duplicate_data)) = 'Y' AND telco = 'telco_a') AS from_a, bool_or(upper(trim("qualify")) = 'Y') AS qualified
  FROM lead_feedback GROUP BY 1, 2
),
r AS (
  SELECT f.lid, f.month, f.from_a, o.sent_at, o.web, o.score, o.bound_code,
    (SELECT max({'at': e.sent_at, 'id': e.lead_id}) FROM own e WHERE e.sent_at < o.sent_at AND e.nid = o.nid AND o.nid <> '') AS by_nid,
    (SELECT max({'at': e.sent_at, 'id': e.lead_id}) FROM own e WHERE e.sent_at < o.sent_at AND e.phone = o.phone AND o.phone <> '' AND NOT o.placeholder) AS by_phone
  FROM f LEFT JOIN own o ON f.lid = o.lead_id WHERE f.lid IS NOT NULL AND f.flagged AND NOT coalesce(f.qualified, false)
),
p AS (
  SELECT *, CASE WHEN sent_at IS NULL THEN 'no_lead' WHEN by_nid IS NOT NULL THEN 'nid' WHEN by_phone IS NOT NULL THEN 'phone' ELSE 'none' END AS proof FROM r
)
SELECT lid AS lead_id, month, proof, coalesce(by_nid, by_phone).id AS earlier_lead_id, coalesce(by_nid, by_phone).at AS earlier_sent_at,
  CAST(CASE WHEN proof <> 'none' OR NOT from_a THEN 0
    WHEN web THEN CASE WHEN score BETWEEN 581 AND 599 THEN 140000 WHEN score >= 600 THEN 168000 ELSE 0 END
    WHEN bound_code = 'MULTI01' THEN 184000 WHEN bound_code = 'MULTI02' THEN 280000 ELSE 0 END AS DECIMAL(20,2)) AS claim
FROM p
