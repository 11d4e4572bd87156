-- Score range and risk group of multi-channel leads.
WITH l AS (
  SELECT lead_id, score, telco_code, CASE WHEN json_valid(other) THEN json_extract_string(other, '$.sender') END AS sender, CASE WHEN json_valid(other) THEN json_extract_string(other, '$.channel') END AS channel,
    CASE WHEN score = 650 AND telco_code = 'telco_a' THEN 'MULTI02' ELSE bound_code END AS bound_code
  FROM leads WHERE bank_code = 'multi_lender'
),
g AS (
  SELECT *, CASE WHEN sender IN ('web_a', 'web_b') THEN 'WEB'
    WHEN (sender = 'sms' OR (sender IS NULL AND channel IS NULL) OR (sender IS DISTINCT FROM 'cold_call' AND channel = 'sms'))
         AND telco_code = 'telco_b' THEN 'CARRIER_B'
    WHEN (sender = 'sms' OR (sender IS NULL AND channel IS NULL) OR (sender IS DISTINCT FROM 'cold_call' AND channel = 'sms'))
         AND telco_code = 'telco_a' THEN 'CARRIER_A'
    ELSE 'other' END AS sender_group
  FROM l
)
SELECT lead_id, bound_code, sender_group,
  coalesce(CASE sender_group
    WHEN 'CARRIER_A' THEN CASE WHEN score BETWEEN 601 AND 630 THEN '[601-630]' WHEN score BETWEEN 631 AND 649 THEN '[631-649]'
                               WHEN score >= 650 THEN '[650+]' END
    WHEN 'WEB' THEN CASE WHEN score BETWEEN 581 AND 599 THEN '[581-600]' WHEN score BETWEEN 600 AND 629 THEN '[600-629]'
                         WHEN score >= 630 THEN '[630+]' WHEN bound_code = 'MULTI00' THEN 'no_score' END
    WHEN 'CARRIER_B' THEN CASE bound_code WHEN 'MULTI01' THEN '[600-629]' WHEN 'MULTI02' THEN '[630+]' END
  END, 'other') AS score_range,
  CASE right(bound_code, 2) WHEN '00' THEN 'No Score' WHEN '01' THEN 'Medium' WHEN '02' THEN 'High score'
       WHEN '03' THEN 'Low' ELSE 'other' END AS risk_group
FROM g
