-- Carrier lead ids claimed through offer checks, traced through forwarded requests and the lead log.
WITH g AS (
  SELECT id, created_at, client_code, CASE WHEN json_valid(downstream_param) THEN json_extract_string(downstream_param, '$.lead_id') END AS x FROM gateway_requests WHERE request_type = 'forward_lead'
),
gp AS (SELECT id, created_at, client_code, TRY_CAST(x AS BIGINT) AS telco_lead_id FROM g WHERE regexp_full_match(x, '-?[0-9]+')),
claimed AS (
  SELECT DISTINCT TRY_CAST(x AS BIGINT) AS telco_lead_id FROM (SELECT CASE WHEN json_valid(result) THEN json_extract_string(result, '$.other.lead_id') END AS x FROM offers) y
  WHERE regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL
),
fwd AS (SELECT telco_lead_id, min(created_at) AS first_forwarded_at FROM gp WHERE telco_lead_id IS NOT NULL GROUP BY telco_lead_id),
known AS (SELECT telco_lead_id, min(lead_id) AS lead_id FROM leads WHERE telco_lead_id IS NOT NULL GROUP BY telco_lead_id)
SELECT c.telco_lead_id, fwd.first_forwarded_at IS NOT NULL AS forwarded, fwd.first_forwarded_at, known.lead_id
FROM claimed c LEFT JOIN fwd ON c.telco_lead_id = fwd.telco_lead_id LEFT JOIN known ON c.telco_lead_id = known.telco_lead_id
