-- Each lead's verdict from its newest feedback file.
WITH f AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(trim(lead_id), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT) END AS lid, month, telco, reason, CASE WHEN upper(trim("qualify")) IN ('Y', 'N') THEN upper(trim("qualify")) END AS v FROM lead_feedback
), f2 AS (SELECT * FROM f WHERE lid IS NOT NULL),
last AS (SELECT lid, max(month) AS m, min(month) AS first_month, count(DISTINCT month) AS months_seen FROM f2 GROUP BY lid),
lr AS (SELECT f2.* FROM f2 JOIN last ON f2.lid = last.lid AND f2.month = last.m),
agg AS (
  SELECT lid, min(telco) AS telco,
    CASE WHEN bool_or(v = 'Y') THEN true WHEN bool_or(v = 'N') THEN false END AS qualified,
    CASE WHEN bool_or(v = 'Y') THEN min(reason) FILTER (WHERE v = 'Y')
         WHEN bool_or(v = 'N') THEN min(reason) FILTER (WHERE v = 'N')
         ELSE min(reason) FILTER (WHERE v IS NULL) END AS reason
  FROM lr GROUP BY lid
)
SELECT agg.lid AS lead_id, telco, qualified, reason, last.m AS latest_month, first_month, months_seen
FROM agg JOIN last ON agg.lid = last.lid
