-- Forwarded gateway requests per client and UTC month, and those without a readable carrier id.
WITH g AS (
  SELECT client_code, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month,
    CASE WHEN json_valid(downstream_param) THEN json_extract_string(downstream_param, '$.lead_id') END AS x
  FROM gateway_requests WHERE request_type = 'forward_lead'
)
SELECT client_code, month, count(*) AS forwarded,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL, false)) AS unparsed
FROM g GROUP BY client_code, month
