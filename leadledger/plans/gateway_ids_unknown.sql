-- Forwarded gateway requests whose carrier lead id is not in our lead log.
WITH g AS (
  SELECT id, created_at, client_code, CASE WHEN json_valid(downstream_param) THEN json_extract_string(downstream_param, '$.lead_id') END AS x FROM gateway_requests WHERE request_type = 'forward_lead'
),
gp AS (SELECT id, created_at, client_code, TRY_CAST(x AS BIGINT) AS telco_lead_id FROM g WHERE regexp_full_match(x, '-?[0-9]+'))
SELECT id, created_at, client_code, telco_lead_id FROM gp
WHERE telco_lead_id IS NOT NULL AND telco_lead_id NOT IN (SELECT telco_lead_id FROM leads WHERE telco_lead_id IS NOT NULL)
