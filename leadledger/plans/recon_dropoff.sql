-- Drop-off billing for the close month.
WITH period AS (SELECT CAST(date_trunc('month', max(timezone('UTC', created_at))) AS DATE) AS p FROM leads),
c AS (SELECT DISTINCT * FROM cards WHERE issued_at IS NOT NULL),
mc AS (SELECT lead_unique_token, min(issued_at) AS mi FROM c GROUP BY lead_unique_token),
fcall AS (SELECT c.* FROM c JOIN mc ON c.lead_unique_token = mc.lead_unique_token AND c.issued_at = mc.mi),
fc AS (SELECT fcall.* FROM fcall, period WHERE timezone('UTC', issued_at) >= period.p AND timezone('UTC', issued_at) < period.p + INTERVAL 1 MONTH),
fa AS (SELECT lead_unique_token, min(application_id) AS application_id FROM applications GROUP BY lead_unique_token),
k AS (
  SELECT * FROM (SELECT DISTINCT * FROM pushes) q
  WHERE type = 'push_app' AND upper(trim(status)) = 'SUCCESS' AND created_at >= TIMESTAMPTZ '2022-10-01 00:00:00+00'
    AND transaction_id IS NOT NULL AND NOT starts_with(transaction_id, 'success:') AND NOT starts_with(transaction_id, 'failure:')
),
fp AS (SELECT application_id, min(created_at) AS first_push FROM k GROUP BY application_id)
SELECT DISTINCT fc.card_no, fa.application_id, CAST(timezone('UTC', fc.issued_at) AS DATE) AS issued_date, CAST(240000 AS DECIMAL(20,2)) AS fee
FROM fc JOIN fa ON fc.lead_unique_token = fa.lead_unique_token JOIN fp ON fa.application_id = fp.application_id
WHERE fp.first_push < fc.issued_at
