-- People the multi-channel lender received more than once.
WITH l AS (
  SELECT CASE WHEN json_valid(other) THEN json_extract_string(other, '$.id_card_number') END AS nid, sent_at FROM leads
  WHERE bank_code = 'multi_lender' AND was_sent AND sent_at IS NOT NULL
), g AS (
  SELECT nid, count(*) AS num_sent, min(sent_at) AS earliest_sent, max(sent_at) AS recent_sent,
    list_sort(list_distinct(list(sent_at))) AS send_times
  FROM l WHERE nid IS NOT NULL GROUP BY nid HAVING count(*) > 1
)
SELECT nid, num_sent, earliest_sent, recent_sent, send_times,
  CAST(12 * (year(timezone('UTC', recent_sent)) - year(timezone('UTC', earliest_sent)))
       + month(timezone('UTC', recent_sent)) - month(timezone('UTC', earliest_sent)) AS INT) AS month_span
FROM g
