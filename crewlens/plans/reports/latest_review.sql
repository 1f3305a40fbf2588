SELECT employee_id, first_name || ' ' || last_name AS full_name, department_name, review_date, score
FROM employees
JOIN departments USING (department_id)
JOIN performance_reviews USING (employee_id)
QUALIFY rank() OVER (PARTITION BY employee_id ORDER BY review_date DESC) = 1
ORDER BY department_name, full_name, review_id
