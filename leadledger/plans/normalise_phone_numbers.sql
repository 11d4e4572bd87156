-- Old 11-digit mobile numbers rewritten to their current 10-digit form.
WITH m(old, new) AS (VALUES ('0120', '090'), ('0121', '093'), ('0122', '091'), ('0123', '094'), ('0124', '086'),
  ('0125', '096'), ('0126', '097'), ('0127', '098'), ('0128', '032'), ('0129', '033'), ('0130', '070'),
  ('0131', '079'), ('0132', '081'), ('0133', '088')),
r AS (
  SELECT DISTINCT 'leads' AS source, phone_number AS raw_phone FROM leads
  UNION SELECT DISTINCT 'product_statement', phone_number FROM product_statement
)
SELECT r.source, r.raw_phone,
  CASE WHEN regexp_full_match(trim(r.raw_phone), '[0-9]{11}') AND m.new IS NOT NULL THEN m.new || right(trim(r.raw_phone), 7)
       ELSE trim(r.raw_phone) END AS phone
FROM r LEFT JOIN m ON substr(trim(r.raw_phone), 1, 4) = m.old
