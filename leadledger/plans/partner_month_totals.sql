-- Billed rows, fees and exceptions per partner and billing month across every reconciliation.
WITH pct AS (
WITH ledger AS (
WITH period AS (SELECT CAST(date_trunc('month', max(timezone('UTC', created_at))) AS DATE) AS p FROM leads),
stmt AS (
  SELECT DISTINCT d.* FROM loan_disbursals d
),
s AS (
  SELECT contract_no, product_name, statement_month,
    CASE WHEN regexp_full_match(regexp_replace(trim(lead_id), '\.0$', ''), '[0-9]+')
         THEN TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT) END AS sid,
    TRY_CAST(substr(sent_date, 1, 10) AS DATE) AS sday,
    TRY_CAST(loan_amount AS DECIMAL(20,2)) AS loan_amount,
    TRY_CAST(commission AS DECIMAL(20,2)) AS commission,
    CASE product_name WHEN 'PL LG TS 37' THEN 'VT37' WHEN 'PL LG TS 47' THEN 'VT47'
         WHEN 'PL LG TS 60' THEN 'VT60' ELSE 'NO-SCORE' END AS product_band
  FROM stmt
),
l AS (
  SELECT lead_id, phone_number, CAST(timezone('UTC', sent_at) AS DATE) AS sday,
    coalesce(score, CASE WHEN regexp_full_match(substr(score_range, 1, 3), '-?[0-9]+')
                         THEN CAST(substr(score_range, 1, 3) AS INT) END) AS score_used
  FROM leads WHERE bank_code = 'pct_lender' AND sent_at IS NOT NULL
),
lb AS (
  SELECT *, CASE WHEN score_used IS NULL THEN NULL WHEN score_used < 0 THEN 'NO-SCORE'
                 WHEN score_used <= 549 THEN 're-check' WHEN score_used <= 585 THEN 'VT60'
                 WHEN score_used <= 625 THEN 'VT47' ELSE 'VT37' END AS band
  FROM l
),
latest AS (
  SELECT phone_number, lead_id, band FROM (
    SELECT *, row_number() OVER (PARTITION BY phone_number ORDER BY sday DESC, lead_id DESC) AS rn
    FROM lb WHERE phone_number IS NOT NULL
  ) WHERE rn = 1
),
m AS (
  SELECT s.*, lb.lead_id AS mlid, lb.phone_number AS mphone, lb.band AS mband
  FROM s LEFT JOIN lb ON s.sid = lb.lead_id AND s.sday = lb.sday
),
r AS (
  SELECT m.*, lp.lead_id AS rlid, lp.band AS rband
  FROM m LEFT JOIN latest lp
    ON m.mphone = lp.phone_number AND m.mlid IS NOT NULL AND m.mband IS DISTINCT FROM m.product_band
),
f AS (
  SELECT contract_no, statement_month,
    CASE WHEN rlid IS NOT NULL THEN rlid ELSE mlid END AS lead_id,
    mphone AS phone_number,
    CASE WHEN rlid IS NOT NULL THEN rband ELSE mband END AS band,
    product_band, loan_amount, commission,
    CASE WHEN mlid IS NULL THEN 'unmatched' WHEN rlid IS NOT NULL THEN 'reattributed' ELSE 'matched' END AS status
  FROM r
),
g AS (
  SELECT *, CAST(CASE WHEN band = 'NO-SCORE' THEN 0.012 ELSE 0.05 END AS DECIMAL(9,6)) AS fee_rate FROM f
)
SELECT statement_month AS period, contract_no, lead_id, phone_number, band, product_band, loan_amount, commission, fee_rate,
  CAST(round_even(loan_amount * fee_rate, 2) AS DECIMAL(20,2)) AS recomputed_fee,
  CAST(round_even(loan_amount * fee_rate, 2) - commission AS DECIMAL(20,2)) AS variance,
  status
FROM g
)
SELECT period, recomputed_fee AS fee, status = 'unmatched' AS ex FROM ledger
),
mc AS (
WITH period AS (SELECT CAST(date_trunc('month', max(timezone('UTC', created_at))) AS DATE) AS p FROM leads),
fb AS (
  SELECT month AS period, 'lead' AS source, CASE WHEN regexp_full_match(regexp_replace(trim(lead_id), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT) END AS lid, CAST(NULL AS DECIMAL(20,2)) AS loan_amount,
    CAST(NULL AS DECIMAL(20,2)) AS sfee, CAST(NULL AS TIMESTAMPTZ) AS disbursed_at
  FROM (SELECT DISTINCT f.* FROM lead_feedback f) x
  WHERE telco = 'telco_a' AND upper(trim("qualify")) = 'Y'
),
ds AS (
  SELECT statement_month AS period, 'disbursal' AS source, CASE WHEN regexp_full_match(regexp_replace(trim(lead_id), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT) END AS lid, TRY_CAST(loan_amount AS DECIMAL(20,2)) AS loan_amount,
    TRY_CAST(fee_non_vat AS DECIMAL(20,2)) AS sfee, disbursed_date AS disbursed_at
  FROM (SELECT DISTINCT d.*, CASE WHEN sheet = 'sms' THEN CAST(round_even(no_of_days, 0) AS INT) WHEN sheet = 'noscore' THEN CAST(trunc(no_of_days) AS INT) END AS days FROM disbursal_statement d) x
  WHERE ((sheet = 'sms' AND days <= 90) OR (sheet = 'noscore' AND days <= 60))
),
r AS (SELECT * FROM fb UNION ALL SELECT * FROM ds),
l AS (SELECT lead_id, telco_code, CASE WHEN json_valid(other) THEN json_extract_string(other, '$.sender') END AS sender, score, bound_code FROM leads WHERE bank_code = 'multi_lender'),
j AS (
  SELECT r.period, r.source, l.lead_id, l.telco_code, l.sender, r.loan_amount, r.sfee, r.disbursed_at,
    CASE WHEN l.sender IN ('web_a', 'web_b') THEN
           CASE WHEN l.score BETWEEN 581 AND 599 THEN '[581-600]' WHEN l.score BETWEEN 600 AND 629 THEN '[600-629]'
                WHEN l.score >= 630 THEN '[630+]' ELSE 'no_score' END
         ELSE CASE l.bound_code WHEN 'MULTI01' THEN '[600-629]' WHEN 'MULTI02' THEN '[630+]' ELSE 'other' END
    END AS score_range
  FROM r LEFT JOIN l ON r.lid = l.lead_id
),
k AS (
  SELECT *, CAST(CASE WHEN source = 'disbursal' THEN sfee
      WHEN sender IN ('web_a', 'web_b') THEN CASE score_range WHEN '[581-600]' THEN 140000 WHEN '[600-629]' THEN 168000
                                                              WHEN '[630+]' THEN 168000 ELSE 0 END
      ELSE CASE score_range WHEN '[600-629]' THEN 184000 WHEN '[630+]' THEN 280000 ELSE 0 END END AS DECIMAL(20,2)) AS fee
  FROM j
),
ledger AS (
  SELECT period, source, lead_id, telco_code, sender, score_range, loan_amount, fee,
    CAST(round_even(fee * 1.1, 0) AS DECIMAL(20,2)) AS fee_with_vat, disbursed_at
  FROM k
)
SELECT period, fee, lead_id IS NULL AS ex FROM ledger
),
tr AS (
WITH period AS (SELECT CAST(date_trunc('month', max(timezone('UTC', created_at))) AS DATE) AS p FROM leads),
s AS (SELECT DISTINCT p.* FROM product_statement p),
sk AS (SELECT *, trim(phone_number) AS ph, CASE WHEN trim(national_id) <> '' THEN trim(national_id) END AS snid FROM s),
el AS (
  SELECT lead_id, phone_number, CAST(timezone('UTC', sent_at) AS DATE) AS sent_day, bound_code, score, CASE WHEN json_valid(other) THEN json_extract_string(other, '$.id_card_number') END AS nid
  FROM leads WHERE bank_code IN ('tier_bank', 'tier_bank_ho') AND was_sent AND send_info IS NOT NULL
    AND phone_number IS NOT NULL AND sent_at IS NOT NULL AND coalesce(CASE WHEN json_valid(pre_scoring_data) THEN json_extract_string(pre_scoring_data, '$.is_qualified') END = 'true', false)
),
ll AS (SELECT * FROM (SELECT *, max(sent_day) OVER (PARTITION BY phone_number) AS m FROM el) x WHERE sent_day = m),
t1 AS (SELECT sk.contract_no, max(ll.lead_id) AS lead_id FROM sk JOIN ll ON sk.ph = ll.phone_number GROUP BY sk.contract_no),
t2 AS (
  SELECT sk.contract_no, max(ll.lead_id) AS lead_id FROM sk JOIN ll ON sk.snid = ll.nid
  WHERE sk.contract_no NOT IN (SELECT contract_no FROM t1) GROUP BY sk.contract_no
),
m AS (
  SELECT sk.*, coalesce(t1.lead_id, t2.lead_id) AS lid,
    CASE WHEN t1.lead_id IS NOT NULL THEN 'phone' WHEN t2.lead_id IS NOT NULL THEN 'nid' ELSE 'none' END AS match_tier
  FROM sk LEFT JOIN t1 ON sk.contract_no = t1.contract_no LEFT JOIN t2 ON sk.contract_no = t2.contract_no
),
f AS (
  SELECT m.*, l2.bound_code AS lb, l2.bank_code AS lbank, l2.score AS lscore, l2.created_at AS lcreated,
    CAST(CASE WHEN product_type = 'CC' THEN 495000
    WHEN product_type = 'UPL' AND score_band = 'B03' THEN 1000000
    WHEN product_type = 'UPL' AND score_band = 'B04' AND TRY_CAST(m.loan_amount AS DECIMAL(20,2)) <= 43000000 THEN 1400000
    WHEN product_type = 'UPL' AND score_band = 'B04' AND TRY_CAST(m.loan_amount AS DECIMAL(20,2)) > 43000000 THEN 1600000
    WHEN product_type = 'UPL' AND score_band = 'B05' AND TRY_CAST(m.loan_amount AS DECIMAL(20,2)) <= 65000000 THEN 1800000
    WHEN product_type = 'UPL' AND score_band = 'B05' AND TRY_CAST(m.loan_amount AS DECIMAL(20,2)) > 65000000 THEN 2000000
    ELSE 0 END AS DECIMAL(20,2)) AS gross_fee
  FROM m LEFT JOIN leads l2 ON m.lid = l2.lead_id
),
ledger AS (
  SELECT statement_month, contract_no, product_type, lid AS lead_id, match_tier, score_band, gross_fee, CAST(round_even(gross_fee / 1.1, 2) AS DECIMAL(20,2)) AS net_fee,
    TRY_CAST(introducer_fee AS DECIMAL(20,2)) AS introducer_fee, CAST(gross_fee - TRY_CAST(introducer_fee AS DECIMAL(20,2)) AS DECIMAL(20,2)) AS variance,
    CASE WHEN lid IS NULL THEN 'lead_not_found'
         WHEN (CASE WHEN split_part(lb, ' ', 1) = 'CC' THEN 'CC' ELSE 'UPL' END) = product_type THEN 'direct_sale'
         ELSE 'cross_sale' END AS sale_type,
    lb, lbank, lscore, lcreated
  FROM f
)
SELECT statement_month AS period, net_fee AS fee, sale_type = 'lead_not_found' AS ex FROM ledger
),
act AS (
WITH period AS (SELECT CAST(date_trunc('month', max(timezone('UTC', created_at))) AS DATE) AS p FROM leads),
cm AS (SELECT DISTINCT cards.* FROM cards WHERE active_at IS NOT NULL),
fa AS (SELECT lead_unique_token, min(application_id) AS application_id FROM applications GROUP BY lead_unique_token),
a AS (
  SELECT fa.lead_unique_token, fa.application_id, ap.lead_phone_number, ap.lead_created_at, ap.utm_campaign
  FROM fa JOIN applications ap ON fa.application_id = ap.application_id
),
o AS (
  SELECT application_id, min(TRY_CAST(x AS BIGINT)) AS telco_lead_id
  FROM (SELECT application_id, CASE WHEN json_valid(result) THEN json_extract_string(result, '$.other.lead_id') END AS x FROM offers) y
  WHERE regexp_full_match(x, '-?[0-9]+') GROUP BY application_id
),
j AS (
  SELECT cm.card_no, cm.active_at, a.application_id, a.lead_phone_number, a.lead_created_at, o.telco_lead_id
  FROM cm LEFT JOIN a ON cm.lead_unique_token = a.lead_unique_token LEFT JOIN o ON a.application_id = o.application_id
),
byid AS (
  SELECT telco_lead_id, phone_number, max(lead_id) AS lead_id FROM leads
  WHERE bank_code = 'card_bank' AND telco_lead_id IS NOT NULL AND phone_number IS NOT NULL GROUP BY telco_lead_id, phone_number
),
byph AS (SELECT phone_number, max(lead_id) AS lead_id FROM leads WHERE bank_code = 'card_bank' AND phone_number IS NOT NULL GROUP BY phone_number),
r AS (
  SELECT j.*, CASE WHEN j.telco_lead_id IS NOT NULL THEN byid.lead_id ELSE byph.lead_id END AS lid
  FROM j LEFT JOIN byid ON j.telco_lead_id = byid.telco_lead_id AND j.lead_phone_number = byid.phone_number
         LEFT JOIN byph ON j.lead_phone_number = byph.phone_number
),
act AS (
  SELECT CAST(date_trunc('month', timezone('UTC', r.active_at)) AS DATE) AS period, r.card_no, r.application_id, r.telco_lead_id, r.lid AS lead_id, l.telco_code, CAST(timezone('UTC', active_at) AS DATE) AS activated_date,
    CAST(CASE WHEN lid IS NULL THEN 0 WHEN l.telco_code = 'telco_a' THEN 300000
              WHEN l.telco_code IN ('telco_b', 'telco_c') THEN 450000 ELSE 0 END AS DECIMAL(20,2)) AS fee,
    r.lead_created_at
  FROM r LEFT JOIN leads l ON r.lid = l.lead_id
)
SELECT period, fee, lead_id IS NULL AS ex FROM act
),
iss AS (
WITH period AS (SELECT CAST(date_trunc('month', max(timezone('UTC', created_at))) AS DATE) AS p FROM leads),
c AS (SELECT DISTINCT * FROM cards WHERE issued_at IS NOT NULL),
mc AS (SELECT lead_unique_token, min(issued_at) AS mi FROM c GROUP BY lead_unique_token),
fcall AS (SELECT c.* FROM c JOIN mc ON c.lead_unique_token = mc.lead_unique_token AND c.issued_at = mc.mi),
fc AS (SELECT fcall.* FROM fcall),
fa AS (SELECT lead_unique_token, min(application_id) AS application_id FROM applications GROUP BY lead_unique_token),
a AS (
  SELECT fa.lead_unique_token, fa.application_id, ap.lead_phone_number, ap.lead_created_at, ap.utm_campaign
  FROM fa JOIN applications ap ON fa.application_id = ap.application_id
),
t AS (
  SELECT unique_token, lead_id, is_offer FROM (
    SELECT unique_token, lead_id, bound_code = 'CARD_OFFER' AS is_offer,
      row_number() OVER (PARTITION BY unique_token
        ORDER BY CASE WHEN bound_code IS NULL THEN 0 WHEN bound_code = 'CARD_OFFER' THEN 2 ELSE 1 END DESC, lead_id DESC) AS rn
    FROM leads WHERE bank_code = 'card_bank' AND unique_token IS NOT NULL
  ) x WHERE rn = 1
)
SELECT CAST(date_trunc('month', timezone('UTC', fc.issued_at)) AS DATE) AS period, t.lead_id IS NULL AS ex, fc.card_no, fc.lead_unique_token, a.application_id, t.lead_id, CASE WHEN upper(card_category) LIKE '%GOLD%' THEN 'GOLD' WHEN upper(card_category) LIKE '%SILVER%' THEN 'SILVER' ELSE 'OTHER' END AS card_class,
  CASE WHEN t.unique_token IS NULL THEN 'digital' WHEN coalesce(t.is_offer, false) THEN 'sms_offer' ELSE 'sms_no_offer' END AS channel,
  CAST(timezone('UTC', fc.issued_at) AS DATE) AS issued_date, CAST(900000 AS DECIMAL(20,2)) AS commission
FROM fc LEFT JOIN a ON fc.lead_unique_token = a.lead_unique_token LEFT JOIN t ON fc.lead_unique_token = t.unique_token
WHERE NOT coalesce(starts_with(lower(a.utm_campaign), 'referral'), false)
),
drp AS (
WITH period AS (SELECT CAST(date_trunc('month', max(timezone('UTC', created_at))) AS DATE) AS p FROM leads),
c AS (SELECT DISTINCT * FROM cards WHERE issued_at IS NOT NULL),
mc AS (SELECT lead_unique_token, min(issued_at) AS mi FROM c GROUP BY lead_unique_token),
fcall AS (SELECT c.* FROM c JOIN mc ON c.lead_unique_token = mc.lead_unique_token AND c.issued_at = mc.mi),
fc AS (SELECT fcall.* FROM fcall),
fa AS (SELECT lead_unique_token, min(application_id) AS application_id FROM applications GROUP BY lead_unique_token),
k AS (
  SELECT * FROM (SELECT DISTINCT * FROM pushes) q
  WHERE type = 'push_app' AND upper(trim(status)) = 'SUCCESS' AND created_at >= TIMESTAMPTZ '2022-10-01 00:00:00+00'
    AND transaction_id IS NOT NULL AND NOT starts_with(transaction_id, 'success:') AND NOT starts_with(transaction_id, 'failure:')
),
fp AS (SELECT application_id, min(created_at) AS first_push FROM k GROUP BY application_id)
SELECT DISTINCT CAST(date_trunc('month', timezone('UTC', fc.issued_at)) AS DATE) AS period, fc.card_no, fa.application_id, CAST(timezone('UTC', fc.issued_at) AS DATE) AS issued_date, CAST(240000 AS DECIMAL(20,2)) AS fee
FROM fc JOIN fa ON fc.lead_unique_token = fa.lead_unique_token JOIN fp ON fa.application_id = fp.application_id
WHERE fp.first_push < fc.issued_at
),
billed AS (
  SELECT 'pct_lender' AS partner, period, fee, ex FROM pct
  UNION ALL SELECT 'multi_lender', period, fee, ex FROM mc
  UNION ALL SELECT 'tier_bank', period, fee, ex FROM tr
  UNION ALL SELECT 'card_bank', period, fee, ex FROM act
  UNION ALL SELECT 'card_bank', period, commission, ex FROM iss
  UNION ALL SELECT 'card_bank', period, fee, false FROM drp
),
b AS (SELECT * FROM billed WHERE period IS NOT NULL),
g AS (
  SELECT partner, period, count(*) AS n, sum(fee) AS fee, count(*) FILTER (WHERE ex) AS ex FROM b GROUP BY partner, period
),
periods AS (
  SELECT statement_month AS period FROM loan_disbursals UNION SELECT month FROM lead_feedback
  UNION SELECT statement_month FROM disbursal_statement UNION SELECT statement_month FROM product_statement
  UNION SELECT CAST(date_trunc('month', timezone('UTC', issued_at)) AS DATE) FROM cards
  UNION SELECT CAST(date_trunc('month', timezone('UTC', active_at)) AS DATE) FROM cards
),
grid AS (
  SELECT DISTINCT b.period, p.partner FROM (SELECT period FROM periods WHERE period IS NOT NULL) b,
    (VALUES ('pct_lender'), ('multi_lender'), ('tier_bank'), ('card_bank')) p(partner)
)
SELECT grid.partner, grid.period, coalesce(g.n, 0) AS billed_rows, CAST(coalesce(g.fee, 0) AS DECIMAL(20,2)) AS fee,
  CAST(round_even(coalesce(g.fee, 0) * 1.1, 0) AS DECIMAL(20,2)) AS fee_with_vat, coalesce(g.ex, 0) AS exceptions
FROM grid LEFT JOIN g ON grid.partner = g.partner AND grid.period = g.period
