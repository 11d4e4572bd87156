-- Every application with the exclusion rules it breaks.
WITH r AS (SELECT application_id, CAST(age + 1 AS INT) AS reported_age, list_filter([
    CASE WHEN age < 21 OR age > 64 THEN 'age' END,
    CASE WHEN lower(trim(career)) = 'unemployed' THEN 'unemployed' END,
    CASE WHEN lower(trim(salary_payment_type)) = 'cash' THEN 'cash_salary' END,
    CASE WHEN verdict_group IS NOT NULL THEN 'bureau' END], lambda x: x IS NOT NULL) AS reasons FROM applications)
SELECT application_id, reported_age, reasons, len(reasons) = 0 AS eligible FROM r
