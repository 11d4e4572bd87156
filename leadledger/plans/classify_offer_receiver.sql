-- Receiver and product type of every tiered-bank lead.
SELECT lead_id,
  CASE WHEN bank_code = 'tier_bank_ho'
         OR (bank_code = 'tier_bank' AND coalesce(bound_code IN ('CC GOLD', 'CC STD', 'CC PLUS') OR starts_with(bound_code, 'HQ '), false))
       THEN 'HQ' ELSE 'TP' END AS receiver,
  CASE WHEN split_part(bound_code, ' ', 1) = 'CC' THEN 'CC' ELSE 'UPL' END AS product_type
FROM leads WHERE bank_code IN ('tier_bank', 'tier_bank_ho')
