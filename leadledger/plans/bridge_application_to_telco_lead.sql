-- Applications with the carrier lead ids recorded in their offer checks.
WITH o AS (SELECT application_id, CASE WHEN json_valid(result) THEN json_extract_string(result, '$.other.lead_id') END AS x FROM offers)
SELECT DISTINCT application_id, TRY_CAST(x AS BIGINT) AS telco_lead_id FROM o
WHERE regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL
