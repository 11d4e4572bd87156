-- Cards billed for drop-off recovery per month of first billing.
WITH c AS (SELECT DISTINCT * FROM cards WHERE issued_at IS NOT NULL),
mc AS (SELECT lead_unique_token, min(issued_at) AS mi FROM c GROUP BY lead_unique_token),
fc AS (SELECT c.* FROM c JOIN mc ON c.lead_unique_token = mc.lead_unique_token AND c.issued_at = mc.mi),
fa AS (SELECT lead_unique_token, min(application_id) AS application_id FROM applications GROUP BY lead_unique_token),
k AS (
  SELECT * FROM (SELECT DISTINCT * FROM pushes) q
  WHERE type = 'push_app' AND upper(trim(status)) = 'SUCCESS' AND created_at >= TIMESTAMPTZ '2022-10-01 00:00:00+00'
    AND transaction_id IS NOT NULL AND NOT starts_with(transaction_id, 'success:') AND NOT starts_with(transaction_id, 'failure:')
),
fp AS (SELECT application_id, min(created_at) AS first_push FROM k GROUP BY application_id),
billed AS (
  SELECT fc.card_no, min(CAST(date_trunc('month', timezone('UTC', fc.issued_at)) AS DATE)) AS period, max(fc.active_at) AS active_at
  FROM fc JOIN fa ON fc.lead_unique_token = fa.lead_unique_token JOIN fp ON fa.application_id = fp.application_id
  WHERE fp.first_push < fc.issued_at GROUP BY fc.card_no
)
SELECT period, count(*) AS cards, count(active_at) AS active_cards, CAST(count(*) * 240000 AS DECIMAL(20,2)) AS fee FROM billed GROUP BY period
