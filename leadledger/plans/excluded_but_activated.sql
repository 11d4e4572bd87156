-- Approved applicants excluded by the rules whose token activated a card anyway.
WITH r AS (
  SELECT application_id, lead_unique_token, list_filter([
    CASE WHEN age < 21 OR age > 64 THEN 'age' END,
    CASE WHEN lower(trim(career)) = 'unemployed' THEN 'unemployed' END,
    CASE WHEN lower(trim(salary_payment_type)) = 'cash' THEN 'cash_salary' END,
    CASE WHEN verdict_group IS NOT NULL THEN 'bureau' END], lambda x: x IS NOT NULL) AS reasons FROM applications WHERE uw_approved_date IS NOT NULL
),
act AS (SELECT lead_unique_token, min(active_at) AS first_active_at FROM cards WHERE active_at IS NOT NULL GROUP BY lead_unique_token)
SELECT r.application_id, act.first_active_at, r.reasons FROM r JOIN act ON r.lead_unique_token = act.lead_unique_token
WHERE len(r.reasons) > 0
