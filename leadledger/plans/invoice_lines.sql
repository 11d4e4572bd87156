-- Invoice lines of the close month per partner: lines, SUBTOTAL, VAT, TOTAL and the total in words.
WITH pct AS (
WITH period AS (SELECT CAST(date_trunc('month', max(timezone('UTC', created_at))) AS DATE) AS p FROM leads),
stmt AS (
  SELECT DISTINCT d.* FROM loan_disbursals d, period WHERE d.statement_month = period.p
),
s AS (
  SELECT contract_no, product_name,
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
  SELECT contract_no,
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
SELECT contract_no, lead_id, phone_number, band, product_band, loan_amount, commission, fee_rate,
  CAST(round_even(loan_amount * fee_rate, 2) AS DECIMAL(20,2)) AS recomputed_fee,
  CAST(round_even(loan_amount * fee_rate, 2) - commission AS DECIMAL(20,2)) AS variance,
  status
FROM g
),
tr AS (
WITH period AS (SELECT CAST(date_trunc('month', max(timezone('UTC', created_at))) AS DATE) AS p FROM leads),
s AS (SELECT DISTINCT p.* FROM product_statement p, period WHERE p.statement_month = period.p),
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
  SELECT contract_no, product_type, lid AS lead_id, match_tier, score_band, gross_fee, CAST(round_even(gross_fee / 1.1, 2) AS DECIMAL(20,2)) AS net_fee,
    TRY_CAST(introducer_fee AS DECIMAL(20,2)) AS introducer_fee, CAST(gross_fee - TRY_CAST(introducer_fee AS DECIMAL(20,2)) AS DECIMAL(20,2)) AS variance,
    CASE WHEN lid IS NULL THEN 'lead_not_found'
         WHEN (CASE WHEN split_part(lb, ' ', 1) = 'CC' THEN 'CC' ELSE 'UPL' END) = product_type THEN 'direct_sale'
         ELSE 'cross_sale' END AS sale_type,
    lb, lbank, lscore, lcreated
  FROM f
)
SELECT contract_no, product_type, lead_id, match_tier, score_band, gross_fee, net_fee, introducer_fee, variance, sale_type
FROM ledger
),
act AS (
WITH period AS (SELECT CAST(date_trunc('month', max(timezone('UTC', created_at))) AS DATE) AS p FROM leads),
cm AS (SELECT DISTINCT cards.* FROM cards, period WHERE timezone('UTC', active_at) >= period.p AND timezone('UTC', active_at) < period.p + INTERVAL 1 MONTH),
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
  SELECT r.card_no, r.application_id, r.telco_lead_id, r.lid AS lead_id, l.telco_code, CAST(timezone('UTC', active_at) AS DATE) AS activated_date,
    CAST(CASE WHEN lid IS NULL THEN 0 WHEN l.telco_code = 'telco_a' THEN 300000
              WHEN l.telco_code IN ('telco_b', 'telco_c') THEN 450000 ELSE 0 END AS DECIMAL(20,2)) AS fee,
    r.lead_created_at
  FROM r LEFT JOIN leads l ON r.lid = l.lead_id
)
SELECT card_no, application_id, telco_lead_id, lead_id, telco_code, activated_date, fee FROM act
),
mc AS (
WITH period AS (SELECT CAST(date_trunc('month', max(timezone('UTC', created_at))) AS DATE) AS p FROM leads),
fb AS (
  SELECT 'lead' AS source, CASE WHEN regexp_full_match(regexp_replace(trim(lead_id), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT) END AS lid, CAST(NULL AS DECIMAL(20,2)) AS loan_amount,
    CAST(NULL AS DECIMAL(20,2)) AS sfee, CAST(NULL AS TIMESTAMPTZ) AS disbursed_at
  FROM (SELECT DISTINCT f.* FROM lead_feedback f, period WHERE f.month = period.p) x
  WHERE telco = 'telco_a' AND upper(trim("qualify")) = 'Y'
),
ds AS (
  SELECT 'disbursal' AS source, CASE WHEN regexp_full_match(regexp_replace(trim(lead_id), '\.0$', ''), '[0-9]+') THEN TRY_CAST(regexp_replace(trim(lead_id), '\.0$', '') AS BIGINT) END AS lid, TRY_CAST(loan_amount AS DECIMAL(20,2)) AS loan_amount,
    TRY_CAST(fee_non_vat AS DECIMAL(20,2)) AS sfee, disbursed_date AS disbursed_at
  FROM (SELECT DISTINCT d.*, CASE WHEN sheet = 'sms' THEN CAST(round_even(no_of_days, 0) AS INT) WHEN sheet = 'noscore' THEN CAST(trunc(no_of_days) AS INT) END AS days FROM disbursal_statement d, period WHERE d.statement_month = period.p) x
  WHERE ((sheet = 'sms' AND days <= 90) OR (sheet = 'noscore' AND days <= 60))
),
r AS (SELECT * FROM fb UNION ALL SELECT * FROM ds),
l AS (SELECT lead_id, telco_code, CASE WHEN json_valid(other) THEN json_extract_string(other, '$.sender') END AS sender, score, bound_code FROM leads WHERE bank_code = 'multi_lender'),
j AS (
  SELECT r.source, l.lead_id, l.telco_code, l.sender, r.loan_amount, r.sfee, r.disbursed_at,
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
  SELECT source, lead_id, telco_code, sender, score_range, loan_amount, fee,
    CAST(round_even(fee * 1.1, 0) AS DECIMAL(20,2)) AS fee_with_vat, disbursed_at
  FROM k
)
SELECT source, lead_id, telco_code, sender, score_range, loan_amount, fee, fee_with_vat FROM ledger
),
lines AS (
  SELECT 'pct_lender' AS partner, 'LOANS' AS line, CAST(NULL AS DECIMAL(20,2)) AS unit_price, fee_rate AS rate, CAST(sum(loan_amount) AS DECIMAL(20,2)) AS base,
    count(*) AS quantity, CAST(sum(recomputed_fee) AS DECIMAL(20,2)) AS amount
  FROM pct GROUP BY fee_rate
  UNION ALL
  SELECT 'multi_lender', 'DISBURSALS', NULL, CAST(CASE telco_code WHEN 'telco_b' THEN 0.055 WHEN 'telco_c' THEN 0.035 END AS DECIMAL(9,6)) AS r,
    sum(loan_amount), count(*), sum(fee)
  FROM mc WHERE source = 'disbursal' GROUP BY r
  UNION ALL
  SELECT 'multi_lender', score_range, fee, NULL, NULL, count(*), count(*) * fee FROM mc WHERE source = 'lead' AND fee > 0 GROUP BY score_range, fee
  UNION ALL
  SELECT 'tier_bank', product_type, gross_fee, NULL, NULL, count(*), CAST(round_even(count(*) * gross_fee / 1.1, 2) AS DECIMAL(20,2))
  FROM tr GROUP BY product_type, gross_fee
  UNION ALL
  SELECT 'card_bank', 'ACTIVATIONS', fee, NULL, NULL, count(*), CAST(count(*) * fee AS DECIMAL(20,2)) FROM act GROUP BY fee
),
sub AS (SELECT partner, CAST(sum(amount) AS DECIMAL(20,2)) AS subtotal FROM lines GROUP BY partner),
foot AS (
  SELECT partner, subtotal, CAST(round_even(subtotal * 0.1, 0) AS DECIMAL(20,2)) AS vat FROM sub
),
tot AS (SELECT partner AS period, CAST(round_even(subtotal + vat, 0) AS DECIMAL(20,0)) AS total FROM foot),
scales(k, scale, word) AS (
  VALUES (0, CAST(1 AS HUGEINT), ''), (1, CAST(1000 AS HUGEINT), ' nghìn'), (2, CAST(1000000 AS HUGEINT), ' triệu'),
    (3, CAST(1000000000 AS HUGEINT), ' tỷ'), (4, CAST(1000000000000 AS HUGEINT), ' nghìn tỷ'),
    (5, CAST(1000000000000000 AS HUGEINT), ' triệu tỷ'), (6, CAST(1000000000000000000 AS HUGEINT), ' tỷ tỷ')
),
g AS (
  SELECT tot.period, scales.k, scales.word,
    CAST((CAST(tot.total AS HUGEINT) // scales.scale) % 1000 AS INTEGER) AS grp,
    CAST(tot.total AS HUGEINT) < scales.scale * 1000 AS is_lead
  FROM tot, scales
),
d AS (SELECT *, grp // 100 AS h, (grp // 10) % 10 AS t, grp % 10 AS u FROM g WHERE grp > 0),
w AS (
  SELECT period, k,
    concat_ws(' ',
      CASE WHEN h > 0 OR NOT is_lead THEN ['không', 'một', 'hai', 'ba', 'bốn', 'năm', 'sáu', 'bảy', 'tám', 'chín'][h + 1] || ' trăm' END,
      CASE WHEN t = 1 THEN 'mười' WHEN t >= 2 THEN ['không', 'một', 'hai', 'ba', 'bốn', 'năm', 'sáu', 'bảy', 'tám', 'chín'][t + 1] || ' mươi'
           WHEN u > 0 AND (h > 0 OR NOT is_lead) THEN 'lẻ' END,
      CASE WHEN u = 0 THEN NULL WHEN u = 1 AND t >= 2 THEN 'mốt' WHEN u = 5 AND t >= 1 THEN 'lăm'
           ELSE ['không', 'một', 'hai', 'ba', 'bốn', 'năm', 'sáu', 'bảy', 'tám', 'chín'][u + 1] END
    ) || word AS words
  FROM d
),
spelled AS (
  SELECT tot.period, tot.total,
  CASE WHEN tot.total = 0 THEN 'không đồng' ELSE string_agg(w.words, ' ' ORDER BY w.k DESC) || ' đồng' END AS words
FROM tot LEFT JOIN w ON tot.period = w.period
GROUP BY tot.period, tot.total
)
SELECT partner, line, unit_price, rate, base, quantity, amount, CAST(NULL AS VARCHAR) AS words FROM lines
UNION ALL SELECT partner, 'SUBTOTAL', NULL, NULL, NULL, NULL, subtotal, NULL FROM foot
UNION ALL SELECT partner, 'VAT', NULL, NULL, NULL, NULL, vat, NULL FROM foot
UNION ALL SELECT foot.partner, 'TOTAL', NULL, NULL, NULL, NULL, CAST(subtotal + vat AS DECIMAL(20,2)), spelled.words
  FROM foot JOIN spelled ON foot.partner = spelled.period
