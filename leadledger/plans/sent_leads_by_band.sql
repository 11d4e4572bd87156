-- Sent percentage-lender leads per batch month, sender, carrier and bound code.
WITH l AS (
  SELECT CAST(date_trunc('month', timezone('UTC', sent_at)) AS DATE) AS batch_month, CASE WHEN json_valid(other) THEN json_extract_string(other, '$.sender') END AS sender, telco_code, bound_code, phone_number, coalesce(CASE WHEN json_valid(pre_scoring_data) THEN json_extract_string(pre_scoring_data, '$.is_qualified') END = 'true', false) AS q
  FROM leads WHERE bank_code = 'pct_lender' AND was_sent AND sent_at IS NOT NULL
)
SELECT batch_month, sender, telco_code, bound_code, count(*) AS leads,
  count(*) FILTER (WHERE q) AS qualified, count(DISTINCT phone_number) AS phones
FROM l GROUP BY batch_month, sender, telco_code, bound_code
