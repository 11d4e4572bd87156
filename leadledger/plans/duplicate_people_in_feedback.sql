-- Feedback leads of the close month sharing a phone or national id with another feedback lead.
WITH period AS (SELECT CAST(date_trunc('month', max(timezone('UTC', created_at))) AS DATE) AS p FROM leads),
f AS (SELECT DISTINCT lead_feedback.* FROM lead_feedback, period WHERE month = period.p),
j AS (SELECT l.lead_id, l.phone_number, CASE WHEN json_valid(l.other) THEN json_extract_string(l.other, '$.id_card_number') END AS nid FROM f JOIN leads l ON CASE WHEN regexp_full_match(regexp_replace(trim(f.lead_id), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(f.lead_id), '\.0$', '') AS BIGINT) END = l.lead_id),
k AS (
  SELECT DISTINCT 'phone' AS kind, phone_number AS value, lead_id FROM j WHERE phone_number IS NOT NULL
  UNION SELECT DISTINCT 'nid', nid, lead_id FROM j WHERE nid IS NOT NULL
),
g AS (SELECT kind, value, count(*) AS group_size FROM k GROUP BY kind, value HAVING count(*) > 1)
SELECT k.kind, k.value, k.lead_id, g.group_size FROM k JOIN g ON k.kind = g.kind AND k.value = g.value
