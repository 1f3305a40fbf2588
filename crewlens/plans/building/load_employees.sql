SELECT employee_number AS employee_id, 'First' || employee_number AS first_name, 'Last' || employee_number AS last_name,
       'employee' || employee_number || '@example.com' AS email, gender, marital_status, department_id, job_id,
       job_level, education_field, education, years_at_company, monthly_income, attrition
FROM {{judged_extract}}
LEFT JOIN departments ON department_name = department
LEFT JOIN job_roles ON job_title = job_role
WHERE verdict = 'accepted'
