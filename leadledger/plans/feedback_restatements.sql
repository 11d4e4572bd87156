-- Leads whose verdict changed between consecutive feedback files.
WITH f AS (SELECT CASE WHEN regexp_full_match(regexp_replace(trim(lead_id), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT) END AS lid, month, CASE WHEN upper(trim("qualify")) IN ('Y', 'N') THEN upper(trim("qualify")) END AS v FROM lead_feedback),
pm AS (SELECT lid, month, max(v) AS v FROM f WHERE lid IS NOT NULL GROUP BY lid, month),
w AS (
  SELECT lid, month, v, lag(month) OVER (PARTITION BY lid ORDER BY month) AS pmonth,
    lag(v) OVER (PARTITION BY lid ORDER BY month) AS pv
  FROM pm
)
SELECT lid AS lead_id, pmonth AS from_month, month AS to_month, pv AS old_verdict, v AS new_verdict
FROM w WHERE pmonth IS NOT NULL AND v IS DISTINCT FROM pv
