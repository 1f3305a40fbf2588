SELECT employee_id, first_name || ' ' || last_name AS full_name, department_name,
       review_date AS last_review_date, reviewer_id AS last_reviewer_id,
       (DATE '2025-08-15' - review_date)::INTEGER AS days_since_review
FROM {{labelled_employees}}
LEFT JOIN (FROM performance_reviews WHERE review_date <= DATE '2025-08-15') USING (employee_id)
WHERE attrit_flag = 0
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY review_date DESC, review_id DESC) = 1
    AND coalesce(days_since_review > 365, true)
