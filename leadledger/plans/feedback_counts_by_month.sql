-- Feedback rows by file month, carrier and submit day.
SELECT month, telco, submit_data, count(*) AS "rows", count(DISTINCT CASE WHEN regexp_full_match(regexp_replace(trim(lead_id), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT) END) AS leads,
  count(*) FILTER (WHERE upper(trim("qualify")) = 'Y') AS qualified
FROM lead_feedback GROUP BY month, telco, submit_data
