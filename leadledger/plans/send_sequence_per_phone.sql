-- Running send number of each percentage-lender lead on its phone.
WITH l AS (
  SELECT lead_id, phone_number, CAST(timezone('UTC', sent_at) AS DATE) AS d FROM leads
  WHERE bank_code = 'pct_lender' AND sent_at IS NOT NULL AND phone_number IS NOT NULL
)
SELECT lead_id, phone_number,
  CAST(row_number() OVER (PARTITION BY phone_number ORDER BY d, lead_id) AS INT) AS seq,
  row_number() OVER (PARTITION BY phone_number ORDER BY d, lead_id) = count(*) OVER (PARTITION BY phone_number) AS is_last
FROM l
