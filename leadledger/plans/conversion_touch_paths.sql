-- Sends that reached the person of each disbursed contract by the day of its disbursal.
WITH l AS (
    SELECT lead_id, bank_code, CASE WHEN bank_code = 'tier_bank_ho' THEN 'tier_bank' ELSE bank_code END AS partner, sent_at,
           CAST(timezone('UTC', sent_at) AS DATE) AS sent_day,
           CASE WHEN json_valid(other) THEN json_extract_string(other, '$.id_card_number') END AS nid
    FROM leads
), c AS (
    SELECT 'pct_lender' AS lender, contract_no, TRY_CAST(disbursed_date AS DATE) AS disbursed_date, lead_id, NULL AS nid
    FROM (SELECT DISTINCT * FROM loan_disbursals)
    UNION ALL
    SELECT 'multi_lender', NULL, CAST(timezone('UTC', disbursed_date) AS DATE), lead_id, NULL FROM (SELECT DISTINCT * FROM disbursal_statement)
    UNION ALL
    SELECT 'tier_bank', contract_no, disbursed_date, NULL, trim(national_id) FROM (SELECT DISTINCT * FROM product_statement)
), p AS (
    SELECT row_number() OVER () AS n, c.lender, c.contract_no, c.disbursed_date, coalesce(c.nid, l.nid) AS person
    FROM c LEFT JOIN l ON l.lead_id = TRY_CAST(regexp_replace(trim(c.lead_id), '\.0$', '') AS BIGINT) AND l.bank_code = c.lender
)
SELECT any_value(p.lender) AS lender, any_value(p.contract_no) AS contract_no, any_value(p.disbursed_date) AS disbursed_date,
       count(l.lead_id) AS touches, count(DISTINCT l.partner) AS partners, min(l.sent_at) AS first_sent_at,
       max_by(l.lead_id, (l.sent_at, l.lead_id)) AS last_lead_id,
       max_by(l.partner, (l.sent_at, l.lead_id)) = any_value(p.lender) AS last_is_own,
       CAST(any_value(p.disbursed_date) - max_by(l.sent_day, (l.sent_at, l.lead_id)) AS INTEGER) AS days_to_disbursal
FROM p LEFT JOIN l ON l.nid = p.person AND p.person <> '' AND l.sent_at IS NOT NULL AND l.sent_day <= p.disbursed_date
GROUP BY p.n
