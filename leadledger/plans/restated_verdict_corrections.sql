-- Billed fees of the multi-channel lender's leads over all months against the fee due by the newest file.
WITH f AS (
  SELECT DISTINCT *, CASE WHEN regexp_full_match(regexp_replace(trim(lead_id), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT) END AS lid
  FROM lead_feedback
),
l AS (SELECT lead_id, score, bound_code, CASE WHEN json_valid(other) THEN json_extract_string(other, '$.sender') END IN ('web_a', 'web_b') AS web FROM leads WHERE bank_code = 'multi_lender'),
fees AS (
  SELECT lead_id, CASE WHEN web THEN CASE WHEN score BETWEEN 581 AND 599 THEN 140000 WHEN score >= 600 THEN 168000 ELSE 0 END
                       WHEN bound_code = 'MULTI01' THEN 184000 WHEN bound_code = 'MULTI02' THEN 280000 ELSE 0 END AS fee
  FROM l
),
b AS (
  SELECT f.lid, f.month, coalesce(fees.fee, 0) AS fee, f.telco = 'telco_a' AND upper(trim(f."qualify")) = 'Y' AS billed
  FROM f LEFT JOIN fees ON f.lid = fees.lead_id WHERE f.lid IS NOT NULL
),
m AS (SELECT lid, max(month) AS latest_month FROM b GROUP BY lid),
r AS (
  SELECT b.lid, m.latest_month, count(DISTINCT b.month) FILTER (WHERE billed) AS months_billed, coalesce(sum(fee) FILTER (WHERE billed), 0) AS billed_fee,
    coalesce(max(fee) FILTER (WHERE billed AND b.month = m.latest_month), 0) AS due_fee
  FROM b JOIN m ON b.lid = m.lid GROUP BY b.lid, m.latest_month
)
SELECT lid AS lead_id, latest_month, months_billed, CAST(billed_fee AS DECIMAL(20,2)) AS billed_fee, CAST(due_fee AS DECIMAL(20,2)) AS due_fee,
  CAST(due_fee - billed_fee AS DECIMAL(20,2)) AS correction
FROM r WHERE due_fee <> billed_fee
