-- Signatures per month and status on each side.
WITH kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lead_phone_number, lead_unique_token
      ORDER BY signed_at DESC, application_id DESC, (status = 'signed') DESC, state_info DESC NULLS LAST, lead_client_code DESC NULLS LAST) AS rn FROM esignatures WHERE status IN ('signed', 'expired')) x WHERE rn = 1
),
u AS (
  SELECT 'ours' AS side, CAST(date_trunc('month', timezone('UTC', signed_at)) AS DATE) AS month, status, lead_phone_number AS phone FROM kept WHERE lead_client_code = 'card_bank'
  UNION ALL
  SELECT 'theirs', month, 'listed', phone_number FROM (SELECT DISTINCT * FROM vendor_signatures) v
)
SELECT side, month, status, count(*) AS "rows", count(DISTINCT phone) AS phones FROM u GROUP BY side, month, status
