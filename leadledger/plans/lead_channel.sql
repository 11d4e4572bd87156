-- Channel label of every lead under both channel rule sets.
SELECT lead_id,
  CASE WHEN CASE WHEN json_valid(other) THEN json_extract_string(other, '$.sender') END IS NULL AND CASE WHEN json_valid(other) THEN json_extract_string(other, '$.channel') END IS NULL THEN 'sms'
       WHEN CASE WHEN json_valid(other) THEN json_extract_string(other, '$.sender') END IN ('sms', 'web_a', 'web_b') THEN CASE WHEN json_valid(other) THEN json_extract_string(other, '$.sender') END END AS channel_v1,
  CASE WHEN CASE WHEN json_valid(other) THEN json_extract_string(other, '$.sender') END = 'sms' OR (CASE WHEN json_valid(other) THEN json_extract_string(other, '$.sender') END IS NULL AND CASE WHEN json_valid(other) THEN json_extract_string(other, '$.channel') END IS NULL) THEN 'SMS'
       WHEN CASE WHEN json_valid(other) THEN json_extract_string(other, '$.sender') END = 'cold_call' THEN 'ColdCall'
       WHEN CASE WHEN json_valid(other) THEN json_extract_string(other, '$.channel') END = 'sms' THEN 'SMS'
       WHEN CASE WHEN json_valid(other) THEN json_extract_string(other, '$.channel') END = 'web_sms' THEN 'WEB_SMS'
       WHEN CASE WHEN json_valid(other) THEN json_extract_string(other, '$.sender') END = 'web_a' AND CASE WHEN json_valid(other) THEN json_extract_string(other, '$.channel') END IS NULL THEN 'WEB_A'
       WHEN CASE WHEN json_valid(other) THEN json_extract_string(other, '$.sender') END = 'web_b' AND CASE WHEN json_valid(other) THEN json_extract_string(other, '$.channel') END IS NULL THEN 'WEB_B'
       ELSE 'NOT_NULL' END AS channel_v2
FROM leads
