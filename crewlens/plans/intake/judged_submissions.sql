SELECT DISTINCT *,
       CASE WHEN review_date IS NULL THEN 'missing_date'
            WHEN length(review_period) > 20 THEN 'period_too_long'
            WHEN employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees)
                THEN 'unknown_employee'
            WHEN reviewer_id IS NOT NULL AND reviewer_id NOT IN (SELECT employee_id FROM employees)
                THEN 'unknown_reviewer'
            ELSE 'accepted' END AS verdict
FROM review_inbox
