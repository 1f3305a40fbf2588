SELECT row_number() OVER (ORDER BY department) AS department_id, department AS department_name
FROM hr_extract
WHERE department IS NOT NULL
GROUP BY department
