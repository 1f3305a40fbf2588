SELECT review_id, row_number() OVER (ORDER BY review_date, employee_id NULLS LAST, review_id) AS new_id
FROM performance_reviews
