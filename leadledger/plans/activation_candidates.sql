-- Applications activated in the four months before the close month, or approved four months before it.
WITH period AS (SELECT CAST(date_trunc('month', max(timezone('UTC', created_at))) AS DATE) AS p FROM leads),
a AS (
  SELECT DISTINCT ap.application_id FROM applications ap, period
  WHERE ap.lead_unique_token IN (
    SELECT lead_unique_token FROM cards, period
    WHERE timezone('UTC', active_at) >= period.p - INTERVAL 4 MONTH AND timezone('UTC', active_at) < period.p)
),
b AS (
  SELECT application_id FROM applications, period
  WHERE uw_approved_date >= period.p - INTERVAL 4 MONTH AND uw_approved_date < period.p - INTERVAL 3 MONTH
),
o AS (
  SELECT application_id, min(TRY_CAST(x AS BIGINT)) AS telco_lead_id
  FROM (SELECT application_id, CASE WHEN json_valid(result) THEN json_extract_string(result, '$.other.lead_id') END AS x FROM offers) y
  WHERE regexp_full_match(x, '-?[0-9]+') GROUP BY application_id
),
u AS (SELECT application_id FROM a UNION SELECT application_id FROM b)
SELECT u.application_id, o.telco_lead_id, u.application_id IN (SELECT application_id FROM a) AS in_a,
  u.application_id IN (SELECT application_id FROM b) AS in_b
FROM u LEFT JOIN o ON u.application_id = o.application_id
