SELECT employee_id, review_id, reviewer_id, review_date, score, reviews
FROM {{newest_reviews}}
JOIN (SELECT employee_id, count(*) AS reviews FROM performance_reviews GROUP BY employee_id) USING (employee_id)
