SELECT employee_id, first_name, last_name, department_name, job_title, years_at_company, monthly_income, attrition
FROM {{labelled_employees}}
ORDER BY employee_id
LIMIT 10
