-- Card class and offer channel of every issued card.
WITH cc AS (SELECT DISTINCT * FROM cards),
t AS (
  SELECT unique_token, lead_id, is_offer FROM (
    SELECT unique_token, lead_id, bound_code = 'CARD_OFFER' AS is_offer,
      row_number() OVER (PARTITION BY unique_token
        ORDER BY CASE WHEN bound_code IS NULL THEN 0 WHEN bound_code = 'CARD_OFFER' THEN 2 ELSE 1 END DESC, lead_id DESC) AS rn
    FROM leads WHERE bank_code = 'card_bank' AND unique_token IS NOT NULL
  ) x WHERE rn = 1
)
SELECT card_no, CASE WHEN upper(card_category) LIKE '%GOLD%' THEN 'GOLD' WHEN upper(card_category) LIKE '%SILVER%' THEN 'SILVER' ELSE 'OTHER' END AS card_class,
  CASE WHEN t.unique_token IS NULL THEN 'digital' WHEN coalesce(t.is_offer, false) THEN 'sms_offer' ELSE 'sms_no_offer' END AS offer_channel
FROM cc LEFT JOIN t ON cc.lead_unique_token = t.unique_token
