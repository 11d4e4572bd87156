-- Earliest issued card of each lead token, ties kept.
WITH c AS (SELECT DISTINCT * FROM cards WHERE issued_at IS NOT NULL),
mc AS (SELECT lead_unique_token, min(issued_at) AS mi FROM c GROUP BY lead_unique_token),
fcall AS (SELECT c.* FROM c JOIN mc ON c.lead_unique_token = mc.lead_unique_token AND c.issued_at = mc.mi)
SELECT lead_unique_token, card_no, issued_at, card_category FROM fcall
