SELECT department_name, count(*) AS reviews, count(*) FILTER (starts_with(last_name, 'O''')) AS prefix_reviews
FROM performance_reviews
JOIN employees USING (employee_id)
JOIN departments USING (department_id)
WHERE review_date >= DATE '2025-01-01' AND score >= 4
GROUP BY department_name
