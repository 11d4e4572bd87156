-- Scoring model version in force on each tiered-bank lead's creation day.
SELECT lead_id, CAST(timezone('UTC', created_at) AS DATE) AS created_day,
  CASE WHEN CAST(timezone('UTC', created_at) AS DATE) < DATE '2020-01-10' THEN 'V2'
       WHEN CAST(timezone('UTC', created_at) AS DATE) <= DATE '2022-05-11' THEN 'V3' ELSE 'V4' END AS version
FROM leads WHERE bank_code IN ('tier_bank', 'tier_bank_ho')
