-- Feedback rows marked as duplicate data, by our channel and month.
WITH f AS (SELECT DISTINCT * FROM lead_feedback),
g AS (SELECT CASE WHEN regexp_full_match(regexp_replace(trim(lead_id), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT) END AS lid, month FROM f WHERE upper(trim(duplicate_data)) = 'Y'),
l AS (SELECT lead_id, CASE WHEN CASE WHEN json_valid(other) THEN json_extract_string(other, '$.sender') END = 'sms' OR (CASE WHEN json_valid(other) THEN json_extract_string(other, '$.sender') END IS NULL AND CASE WHEN json_valid(other) THEN json_extract_string(other, '$.channel') END IS NULL) THEN 'SMS'
       WHEN CASE WHEN json_valid(other) THEN json_extract_string(other, '$.sender') END = 'cold_call' THEN 'ColdCall'
       WHEN CASE WHEN json_valid(other) THEN json_extract_string(other, '$.channel') END = 'sms' THEN 'SMS'
       WHEN CASE WHEN json_valid(other) THEN json_extract_string(other, '$.channel') END = 'web_sms' THEN 'WEB_SMS'
       WHEN CASE WHEN json_valid(other) THEN json_extract_string(other, '$.sender') END = 'web_a' AND CASE WHEN json_valid(other) THEN json_extract_string(other, '$.channel') END IS NULL THEN 'WEB_A'
       WHEN CASE WHEN json_valid(other) THEN json_extract_string(other, '$.sender') END = 'web_b' AND CASE WHEN json_valid(other) THEN json_extract_string(other, '$.channel') END IS NULL THEN 'WEB_B'
       ELSE 'NOT_NULL' END AS channel FROM leads)
SELECT g.month, l.channel, count(*) AS "rows", count(DISTINCT g.lid) AS leads
FROM g LEFT JOIN l ON g.lid = l.lead_id GROUP BY g.month, l.channel
