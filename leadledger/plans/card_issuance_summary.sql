-- Issued cards and commission of the close month by channel and card class.
WITH iss AS (
WITH period AS (SELECT CAST(date_trunc('month', max(timezone('UTC', created_at))) AS DATE) AS p FROM leads),
c AS (SELECT DISTINCT * FROM cards WHERE issued_at IS NOT NULL),
mc AS (SELECT lead_unique_token, min(issued_at) AS mi FROM c GROUP BY lead_unique_token),
fcall AS (SELECT c.* FROM c JOIN mc ON c.lead_unique_token = mc.lead_unique_token AND c.issued_at = mc.mi),
fc AS (SELECT fcall.* FROM fcall, period WHERE timezone('UTC', issued_at) >= period.p AND timezone('UTC', issued_at) < period.p + INTERVAL 1 MONTH),
fa AS (SELECT lead_unique_token, min(application_id) AS application_id FROM applications GROUP BY lead_unique_token),
a AS (
  SELECT fa.lead_unique_token, fa.application_id, ap.lead_phone_number, ap.lead_created_at, ap.utm_campaign
  FROM fa JOIN applications ap ON fa.application_id = ap.application_id
),
t AS (
  SELECT unique_token, lead_id, is_offer FROM (
    SELECT unique_token, lead_id, bound_code = 'CARD_OFFER' AS is_offer,
      row_number() OVER (PARTITION BY unique_token
        ORDER BY CASE WHEN bound_code IS NULL THEN 0 WHEN bound_code = 'CARD_OFFER' THEN 2 ELSE 1 END DESC, lead_id DESC) AS rn
    FROM leads WHERE bank_code = 'card_bank' AND unique_token IS NOT NULL
  ) x WHERE rn = 1
)
SELECT fc.card_no, fc.lead_unique_token, a.application_id, t.lead_id, CASE WHEN upper(card_category) LIKE '%GOLD%' THEN 'GOLD' WHEN upper(card_category) LIKE '%SILVER%' THEN 'SILVER' ELSE 'OTHER' END AS card_class,
  CASE WHEN t.unique_token IS NULL THEN 'digital' WHEN coalesce(t.is_offer, false) THEN 'sms_offer' ELSE 'sms_no_offer' END AS channel,
  CAST(timezone('UTC', fc.issued_at) AS DATE) AS issued_date, CAST(900000 AS DECIMAL(20,2)) AS commission
FROM fc LEFT JOIN a ON fc.lead_unique_token = a.lead_unique_token LEFT JOIN t ON fc.lead_unique_token = t.unique_token
WHERE NOT coalesce(starts_with(lower(a.utm_campaign), 'referral'), false)
)
SELECT channel, card_class, count(*) AS cards, CAST(sum(commission) AS DECIMAL(20,2)) AS commission FROM iss GROUP BY channel, card_class
