SELECT employee_id, first_name || ' ' || last_name AS full_name, department_name, score
FROM performance_reviews
JOIN employees USING (employee_id)
JOIN departments USING (department_id)
WINDOW department AS (PARTITION BY department_id)
QUALIFY score * count(score) OVER department < sum(score) OVER department
