-- Registrations, sent leads, loans and commission per registration month and marketing source.
WITH r AS (
  SELECT r.registration_id, r.lead_id, r.created_at, lower(trim(r.source)) AS source, lower(trim(o.utm_source)) AS utm, lower(trim(o.utm_campaign)) AS campaign
  FROM registrations r LEFT JOIN otps o ON r.otp_id = o.otp_id
),
s AS (
  SELECT registration_id, lead_id, created_at, CASE
    WHEN source = 'portal_a' THEN 'Portal A' WHEN source = 'portal_b' THEN 'Portal B' WHEN starts_with(utm, 'dir') THEN utm
    WHEN utm = 'affiliate_one' THEN 'Affiliate One' WHEN utm = 'affiliate_two' THEN 'Affiliate Two'
    WHEN contains(utm, 'social') OR starts_with(utm, 'chatbot') THEN 'Social' WHEN source = 'android_app' THEN 'Android App'
    WHEN campaign = 'message_push' OR starts_with(utm, 'msg') THEN 'Messaging' WHEN starts_with(utm, 'search_ad') THEN 'Search Ads'
    WHEN utm = 'mailing' THEN 'Mailing' WHEN utm IN ('native', 'native.com') THEN 'Native Ads' ELSE 'Others' END AS lead_source
  FROM r
),
loans AS (
  SELECT x.registration_id, TRY_CAST(d.commission AS DECIMAL(20,2)) AS commission
  FROM (SELECT DISTINCT * FROM loan_disbursals) d
  JOIN leads l ON l.bank_code = 'pct_lender' AND l.lead_id = TRY_CAST(regexp_replace(trim(d.lead_id), '\.0$', '') AS BIGINT)
  JOIN (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY created_at DESC, registration_id DESC) AS n FROM s) x ON x.lead_id = l.lead_id AND x.n = 1
),
earned AS (SELECT registration_id, count(*) AS loans, sum(commission) AS commission FROM loans GROUP BY 1)
SELECT CAST(date_trunc('month', timezone('UTC', s.created_at)) AS DATE) AS month, s.lead_source, count(*) AS registrations, count(DISTINCT l.lead_id) AS sent_leads,
  coalesce(sum(e.loans), 0) AS loans, CAST(coalesce(sum(e.commission), 0) AS DECIMAL(20,2)) AS commission
FROM s LEFT JOIN earned e ON e.registration_id = s.registration_id LEFT JOIN leads l ON l.lead_id = s.lead_id AND l.sent_at IS NOT NULL
GROUP BY 1, 2
