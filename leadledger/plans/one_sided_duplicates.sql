-- Phones repeated on only one side of the close month's signature comparison.
WITH period AS (SELECT CAST(date_trunc('month', max(timezone('UTC', created_at))) AS DATE) AS p FROM leads),
o AS (
  SELECT lead_phone_number AS phone_number, count(*) AS our_count FROM esignatures, period
  WHERE status IN ('signed', 'expired') AND lead_client_code = 'card_bank' AND timezone('UTC', signed_at) >= period.p AND timezone('UTC', signed_at) < period.p + INTERVAL 1 MONTH
    AND lead_phone_number IS NOT NULL
  GROUP BY lead_phone_number
),
t AS (
  SELECT phone_number, count(*) AS their_count FROM vendor_signatures, period
  WHERE month = period.p AND phone_number IS NOT NULL GROUP BY phone_number
),
j AS (
  SELECT coalesce(o.phone_number, t.phone_number) AS phone_number, coalesce(our_count, 0) AS our_count,
    coalesce(their_count, 0) AS their_count
  FROM o FULL OUTER JOIN t ON o.phone_number = t.phone_number
)
SELECT * FROM j WHERE (our_count > 1) <> (their_count > 1)
