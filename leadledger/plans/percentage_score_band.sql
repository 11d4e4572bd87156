-- Percentage-lender band of every lead from its score or score range.
WITH l AS (
  SELECT lead_id, bound_code, coalesce(score, CASE WHEN regexp_full_match(substr(score_range, 1, 3), '-?[0-9]+') THEN CAST(substr(score_range, 1, 3) AS INT) END) AS score_used FROM leads WHERE bank_code = 'pct_lender'
), b AS (
  SELECT *, CASE WHEN score_used IS NULL THEN NULL WHEN score_used < 0 THEN 'NO-SCORE'
                 WHEN score_used <= 549 THEN 're-check' WHEN score_used <= 585 THEN 'VT60'
                 WHEN score_used <= 625 THEN 'VT47' ELSE 'VT37' END AS band
  FROM l
)
SELECT lead_id, score_used, band,
  CASE WHEN band IS NOT NULL AND bound_code IS NOT NULL THEN band = bound_code END AS band_agrees
FROM b
