SELECT *
FROM performance_reviews
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY review_date DESC, review_id DESC) = 1
