-- Activated cards and fees per carrier, activation cycle and lead month, with totals.
WITH period AS (SELECT CAST(date_trunc('month', max(timezone('UTC', created_at))) AS DATE) AS p FROM leads),
cm AS (SELECT DISTINCT cards.* FROM cards, period WHERE timezone('UTC', active_at) >= period.p AND timezone('UTC', active_at) < period.p + INTERVAL 1 MONTH),
fa AS (SELECT lead_unique_token, min(application_id) AS application_id FROM applications GROUP BY lead_unique_token),
a AS (
  SELECT fa.lead_unique_token, fa.application_id, ap.lead_phone_number, ap.lead_created_at, ap.utm_campaign
  FROM fa JOIN applications ap ON fa.application_id = ap.application_id
),
o AS (
  SELECT application_id, min(TRY_CAST(x AS BIGINT)) AS telco_lead_id
  FROM (SELECT application_id, CASE WHEN json_valid(result) THEN json_extract_string(result, '$.other.lead_id') END AS x FROM offers) y
  WHERE regexp_full_match(x, '-?[0-9]+') GROUP BY application_id
),
j AS (
  SELECT cm.card_no, cm.active_at, a.application_id, a.lead_phone_number, a.lead_created_at, o.telco_lead_id
  FROM cm LEFT JOIN a ON cm.lead_unique_token = a.lead_unique_token LEFT JOIN o ON a.application_id = o.application_id
),
byid AS (
  SELECT telco_lead_id, phone_number, max(lead_id) AS lead_id FROM leads
  WHERE bank_code = 'card_bank' AND telco_lead_id IS NOT NULL AND phone_number IS NOT NULL GROUP BY telco_lead_id, phone_number
),
byph AS (SELECT phone_number, max(lead_id) AS lead_id FROM leads WHERE bank_code = 'card_bank' AND phone_number IS NOT NULL GROUP BY phone_number),
r AS (
  SELECT j.*, CASE WHEN j.telco_lead_id IS NOT NULL THEN byid.lead_id ELSE byph.lead_id END AS lid
  FROM j LEFT JOIN byid ON j.telco_lead_id = byid.telco_lead_id AND j.lead_phone_number = byid.phone_number
         LEFT JOIN byph ON j.lead_phone_number = byph.phone_number
),
act AS (
  SELECT r.card_no, r.application_id, r.telco_lead_id, r.lid AS lead_id, l.telco_code, CAST(timezone('UTC', active_at) AS DATE) AS activated_date,
    CAST(CASE WHEN lid IS NULL THEN 0 WHEN l.telco_code = 'telco_a' THEN 300000
              WHEN l.telco_code IN ('telco_b', 'telco_c') THEN 450000 ELSE 0 END AS DECIMAL(20,2)) AS fee,
    r.lead_created_at
  FROM r LEFT JOIN leads l ON r.lid = l.lead_id
),
d AS (
  SELECT *, strftime(date_trunc('month', activated_date), '%d.%m.%Y') || ' - ' || strftime(last_day(activated_date), '%d.%m.%Y') AS cycle,
    CAST(date_trunc('month', timezone('UTC', lead_created_at)) AS DATE) AS lead_month
  FROM act
)
SELECT telco_code, cycle, lead_month, count(*) AS cards, CAST(sum(fee) AS DECIMAL(20,2)) AS amount FROM d GROUP BY telco_code, cycle, lead_month
UNION ALL
SELECT telco_code, 'TOTAL', CAST(NULL AS DATE), count(*), CAST(sum(fee) AS DECIMAL(20,2)) FROM d GROUP BY telco_code
