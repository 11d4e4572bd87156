-- Tiered bank's gross and net fee recomputed for every statement row.
WITH d AS (SELECT DISTINCT * FROM product_statement),
f AS (SELECT *, CAST(CASE WHEN product_type = 'CC' THEN 495000
    WHEN product_type = 'UPL' AND score_band = 'B03' THEN 1000000
    WHEN product_type = 'UPL' AND score_band = 'B04' AND TRY_CAST(loan_amount AS DECIMAL(20,2)) <= 43000000 THEN 1400000
    WHEN product_type = 'UPL' AND score_band = 'B04' AND TRY_CAST(loan_amount AS DECIMAL(20,2)) > 43000000 THEN 1600000
    WHEN product_type = 'UPL' AND score_band = 'B05' AND TRY_CAST(loan_amount AS DECIMAL(20,2)) <= 65000000 THEN 1800000
    WHEN product_type = 'UPL' AND score_band = 'B05' AND TRY_CAST(loan_amount AS DECIMAL(20,2)) > 65000000 THEN 2000000
    ELSE 0 END AS DECIMAL(20,2)) AS gross_fee FROM d)
SELECT contract_no, product_type, score_band, gross_fee, CAST(round_even(gross_fee / 1.1, 2) AS DECIMAL(20,2)) AS net_fee,
  gross_fee = TRY_CAST(introducer_fee AS DECIMAL(20,2)) AS fee_matches
FROM f
