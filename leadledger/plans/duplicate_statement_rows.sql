-- Members of lead-id duplicate groups in the close month's feedback.
WITH period AS (SELECT CAST(date_trunc('month', max(timezone('UTC', created_at))) AS DATE) AS p FROM leads),
f AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(trim(lead_id), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT) END AS lid, "qualify", reason FROM lead_feedback, period WHERE month = period.p
),
c AS (SELECT lid, count(*) AS n FROM f WHERE lid IS NOT NULL GROUP BY lid HAVING count(*) >= 2)
SELECT f.lid AS lead_id, "qualify", reason, c.n AS dup_count FROM f JOIN c ON f.lid = c.lid
