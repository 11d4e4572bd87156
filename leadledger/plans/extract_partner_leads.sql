-- Sent leads of the percentage lender with their JSON attributes parsed.
WITH l AS (
  SELECT *, CASE WHEN json_valid(other) THEN other END AS o FROM leads
  WHERE bank_code = 'pct_lender' AND was_sent AND sent_at IS NOT NULL
)
SELECT lead_id, phone_number, bound_code, coalesce(score, CASE WHEN regexp_full_match(substr(score_range, 1, 3), '-?[0-9]+') THEN CAST(substr(score_range, 1, 3) AS INT) END) AS score, telco_code,
  CAST(timezone('UTC', sent_at) AS DATE) AS sent_day, CAST(date_trunc('month', timezone('UTC', sent_at)) AS DATE) AS batch_month,
  json_extract_string(o, '$.sender') AS sender, json_extract_string(o, '$.channel') AS channel,
  json_extract_string(o, '$.province') AS province, json_extract_string(o, '$.id_card_number') AS nid,
  coalesce(json_extract_string(o, '$.recycled') = 'true', false) AS recycled,
  coalesce(CASE WHEN json_valid(pre_scoring_data) THEN json_extract_string(pre_scoring_data, '$.is_qualified') END = 'true', false) AS qualified,
  coalesce(was_sent AND send_info IS NOT NULL, false) AS forwarded
FROM l
