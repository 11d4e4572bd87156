-- Rows lacking a key needed for billing, per checked column.
SELECT 'loan_disbursals' AS table_name, 'lead_id' AS column_name,
  count(*) FILTER (WHERE CASE WHEN regexp_full_match(regexp_replace(trim(lead_id), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT) END IS NULL) AS bad_rows, count(*) AS total_rows FROM loan_disbursals
UNION ALL
SELECT 'leads', 'phone_number', count(*) FILTER (WHERE CASE WHEN trim(phone_number) <> '' THEN trim(phone_number) END IS NULL), count(*) FROM leads
UNION ALL
SELECT 'leads', 'score_used', count(*) FILTER (WHERE coalesce(score, CASE WHEN regexp_full_match(substr(score_range, 1, 3), '-?[0-9]+') THEN CAST(substr(score_range, 1, 3) AS INT) END) IS NULL), count(*) FROM leads
UNION ALL
SELECT 'applications', 'lead_phone_number', count(*) FILTER (WHERE CASE WHEN trim(lead_phone_number) <> '' THEN trim(lead_phone_number) END IS NULL), count(*) FROM applications
UNION ALL
SELECT 'applications', 'utm_campaign', count(*) FILTER (WHERE CASE WHEN trim(utm_campaign) <> '' THEN trim(utm_campaign) END IS NULL), count(*) FROM applications
