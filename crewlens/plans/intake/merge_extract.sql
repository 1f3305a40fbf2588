WITH accepted AS (
    FROM {{judged_extract}} WHERE verdict = 'accepted'
), all_departments AS (
    FROM departments
    UNION ALL
    SELECT (SELECT coalesce(max(department_id), 0) FROM departments) + row_number() OVER (ORDER BY name), name
    FROM (SELECT department AS name FROM accepted WHERE name IS NOT NULL EXCEPT SELECT department_name FROM departments)
), all_jobs AS (
    FROM job_roles
    UNION ALL
    SELECT (SELECT coalesce(max(job_id), 0) FROM job_roles) + row_number() OVER (ORDER BY name), name
    FROM (SELECT job_role AS name FROM accepted WHERE name IS NOT NULL EXCEPT SELECT job_title FROM job_roles)
), incoming AS (
    SELECT employee_number AS employee_id,
           coalesce(stored.first_name, 'First' || employee_number) AS first_name,
           coalesce(stored.last_name, 'Last' || employee_number) AS last_name,
           if(stored.employee_id IS NULL, 'employee' || employee_number || '@example.com', stored.email) AS email,
           gender, marital_status, department_id, job_id, job_level, education_field, education, years_at_company,
           monthly_income, attrition
    FROM accepted
    LEFT JOIN all_departments ON department_name = department
    LEFT JOIN all_jobs ON job_title = job_role
    LEFT JOIN (SELECT employee_id, first_name, last_name, email FROM employees) AS stored
        ON stored.employee_id = employee_number
)
SELECT *, if(employee_id IN (SELECT employee_id FROM employees), 'updated', 'inserted') AS action
FROM (FROM incoming EXCEPT FROM employees)
UNION ALL
SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM employees)
UNION ALL
SELECT *, 'absent' FROM employees ANTI JOIN incoming USING (employee_id)
