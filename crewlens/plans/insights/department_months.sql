SELECT department_name, date_trunc('month', review_date)::DATE AS month, count(*) AS n, sum(score) AS total
FROM performance_reviews
JOIN employees USING (employee_id)
JOIN departments USING (department_id)
WHERE score IS NOT NULL
GROUP BY ALL
