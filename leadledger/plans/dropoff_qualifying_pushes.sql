-- Drop-off pushes that count for billing, with each application's first one.
WITH k AS (
  SELECT * FROM (SELECT DISTINCT * FROM pushes) q
  WHERE type = 'push_app' AND upper(trim(status)) = 'SUCCESS' AND created_at >= TIMESTAMPTZ '2022-10-01 00:00:00+00'
    AND transaction_id IS NOT NULL AND NOT starts_with(transaction_id, 'success:') AND NOT starts_with(transaction_id, 'failure:')
)
SELECT application_id, created_at, transaction_id, min(created_at) OVER (PARTITION BY application_id) AS first_push_at FROM k
