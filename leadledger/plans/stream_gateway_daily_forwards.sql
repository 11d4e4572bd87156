-- Forwarded requests and distinct carrier leads per client and UTC day.
WITH g AS (
  SELECT client_code, CAST(timezone('UTC', created_at) AS DATE) AS day, CASE WHEN json_valid(downstream_param) THEN json_extract_string(downstream_param, '$.lead_id') END AS x
  FROM gateway_requests WHERE request_type = 'forward_lead'
)
SELECT client_code, day, count(*) AS requests,
  count(DISTINCT CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN TRY_CAST(x AS BIGINT) END) AS leads
FROM g GROUP BY client_code, day
