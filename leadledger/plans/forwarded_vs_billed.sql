-- Phones forwarded to the tiered bank in the 90 days to month end against phones on its statement.
WITH period AS (SELECT CAST(date_trunc('month', max(timezone('UTC', created_at))) AS DATE) AS p FROM leads),
el AS (
  SELECT lead_id, phone_number, CAST(timezone('UTC', sent_at) AS DATE) AS sent_day, bound_code, score, CASE WHEN json_valid(other) THEN json_extract_string(other, '$.id_card_number') END AS nid
  FROM leads WHERE bank_code IN ('tier_bank', 'tier_bank_ho') AND was_sent AND send_info IS NOT NULL
    AND phone_number IS NOT NULL AND sent_at IS NOT NULL AND coalesce(CASE WHEN json_valid(pre_scoring_data) THEN json_extract_string(pre_scoring_data, '$.is_qualified') END = 'true', false)
),
ll AS (SELECT * FROM (SELECT *, max(sent_day) OVER (PARTITION BY phone_number) AS m FROM el) x WHERE sent_day = m),
ours AS (
  SELECT DISTINCT CASE WHEN trim(phone_number) <> '' THEN trim(phone_number) END AS phone_number FROM ll, period
  WHERE sent_day BETWEEN last_day(period.p) - INTERVAL 89 DAY AND last_day(period.p)
),
theirs AS (SELECT DISTINCT CASE WHEN trim(phone_number) <> '' THEN trim(phone_number) END AS phone_number FROM product_statement, period WHERE statement_month = period.p),
j AS (
  SELECT coalesce(o.phone_number, t.phone_number) AS phone_number, o.phone_number IS NOT NULL AS a, t.phone_number IS NOT NULL AS b
  FROM (SELECT * FROM ours WHERE phone_number IS NOT NULL) o FULL OUTER JOIN (SELECT * FROM theirs WHERE phone_number IS NOT NULL) t
    ON o.phone_number = t.phone_number
)
SELECT phone_number, CASE WHEN a AND b THEN 'both' WHEN a THEN 'ours_only' ELSE 'theirs_only' END AS side FROM j
