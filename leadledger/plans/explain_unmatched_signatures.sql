-- Evidence for phones found on only one side of the close month's signature comparison.
WITH period AS (SELECT CAST(date_trunc('month', max(timezone('UTC', created_at))) AS DATE) AS p FROM leads),
s AS (
  SELECT esignatures.* FROM esignatures, period
  WHERE status IN ('signed', 'expired') AND lead_client_code = 'card_bank' AND timezone('UTC', signed_at) >= period.p AND timezone('UTC', signed_at) < period.p + INTERVAL 1 MONTH
),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lead_phone_number, lead_unique_token
      ORDER BY signed_at DESC, application_id DESC, (status = 'signed') DESC, state_info DESC NULLS LAST, lead_client_code DESC NULLS LAST) AS rn FROM s) x WHERE rn = 1 AND lead_phone_number IS NOT NULL),
o AS (SELECT lead_phone_number AS phone_number, count(*) AS our_count, bool_or(status = 'expired') AS expired FROM kept GROUP BY lead_phone_number),
t AS (
  SELECT phone_number, count(*) AS their_count
  FROM (SELECT DISTINCT v.* FROM vendor_signatures v, period WHERE v.month = period.p) y
  WHERE phone_number IS NOT NULL GROUP BY phone_number
),
ov AS (SELECT DISTINCT phone_number FROM vendor_signatures, period WHERE month <> period.p AND phone_number IS NOT NULL),
oo AS (
  SELECT DISTINCT lead_phone_number AS phone_number FROM esignatures, period
  WHERE status IN ('signed', 'expired') AND lead_client_code = 'card_bank' AND lead_phone_number IS NOT NULL
    AND NOT (timezone('UTC', signed_at) >= period.p AND timezone('UTC', signed_at) < period.p + INTERVAL 1 MONTH)
),
j AS (
  SELECT coalesce(o.phone_number, t.phone_number) AS phone_number, o.our_count, t.their_count, o.expired
  FROM o FULL OUTER JOIN t ON o.phone_number = t.phone_number
),
esign AS (
  SELECT phone_number,
    CASE WHEN our_count IS NOT NULL AND their_count IS NOT NULL THEN 'both' WHEN our_count IS NOT NULL THEN 'ours_only' ELSE 'theirs_only' END AS side,
    coalesce(our_count, 0) AS our_count, coalesce(their_count, 0) AS their_count,
    CASE WHEN their_count IS NULL AND phone_number IN (SELECT phone_number FROM ov) THEN 'other_month'
         WHEN their_count IS NULL AND expired THEN 'expired'
         WHEN our_count IS NULL AND phone_number IN (SELECT phone_number FROM oo) THEN 'other_month' END AS reason
  FROM j
),
vv AS (
  SELECT phone_number, bool_or(month < (SELECT p FROM period)) AS earlier, bool_or(month > (SELECT p FROM period)) AS later
  FROM vendor_signatures WHERE phone_number IS NOT NULL GROUP BY phone_number
),
ex AS (SELECT DISTINCT lead_phone_number AS phone_number FROM kept WHERE status = 'expired'),
ap AS (SELECT DISTINCT lead_phone_number AS phone_number FROM applications WHERE lead_phone_number IS NOT NULL)
SELECT e.phone_number, e.side,
  CASE WHEN coalesce(vv.earlier, false) THEN 'listed_earlier'
       WHEN coalesce(vv.later, false) THEN 'listed_later'
       WHEN e.phone_number IN (SELECT phone_number FROM ex) THEN 'expired'
       WHEN e.side = 'theirs_only' AND e.phone_number NOT IN (SELECT phone_number FROM ap) THEN 'no_application'
       ELSE 'unexplained' END AS evidence
FROM esign e LEFT JOIN vv ON e.phone_number = vv.phone_number
WHERE e.side <> 'both'
