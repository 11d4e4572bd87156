-- Eligible tiered-bank leads on each phone's latest send day, ties kept.
WITH l AS (
  SELECT lead_id, phone_number, CAST(timezone('UTC', sent_at) AS DATE) AS sent_day, bound_code, score, CASE WHEN json_valid(other) THEN json_extract_string(other, '$.id_card_number') END AS nid
  FROM leads WHERE bank_code IN ('tier_bank', 'tier_bank_ho') AND was_sent AND send_info IS NOT NULL
    AND phone_number IS NOT NULL AND sent_at IS NOT NULL AND coalesce(CASE WHEN json_valid(pre_scoring_data) THEN json_extract_string(pre_scoring_data, '$.is_qualified') END = 'true', false)
)
SELECT phone_number, lead_id, sent_day, bound_code, score FROM (
  SELECT *, max(sent_day) OVER (PARTITION BY phone_number) AS m FROM l
) WHERE sent_day = m
