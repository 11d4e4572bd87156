-- Sent leads per partner and month on phones carried by more than 1000 sent leads.
WITH s AS (SELECT * FROM leads WHERE sent_at IS NOT NULL AND phone_number IS NOT NULL),
f AS (SELECT phone_number FROM s GROUP BY phone_number HAVING count(*) > 1000)
SELECT phone_number, bank_code, CAST(date_trunc('month', timezone('UTC', sent_at)) AS DATE) AS month, count(*) AS leads
FROM s WHERE phone_number IN (SELECT phone_number FROM f)
GROUP BY phone_number, bank_code, month
