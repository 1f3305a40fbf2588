SELECT employee_id, first_name || ' ' || last_name AS full_name, department_name
FROM employees
JOIN departments USING (department_id)
ANTI JOIN (FROM employee_training WHERE enrollment_date >= DATE '2025-08-15' - 365) USING (employee_id)
