-- The initial reviews without their drawn reviewers.
SELECT employee_number AS employee_id, DATE '2025-08-15' AS review_date, '2025-Q3' AS review_period,
       performance_rating AS score, NULL::VARCHAR AS comments
FROM hr_extract
SEMI JOIN employees ON employee_id = employee_number
