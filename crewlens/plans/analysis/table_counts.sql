FROM (VALUES
    ('departments', (SELECT count(*) FROM departments)),
    ('job_roles', (SELECT count(*) FROM job_roles)),
    ('employees', (SELECT count(*) FROM employees)),
    ('performance_reviews', (SELECT count(*) FROM performance_reviews)),
    ('surveys', (SELECT count(*) FROM surveys)),
    ('survey_responses', (SELECT count(*) FROM survey_responses)),
    ('training_programs', (SELECT count(*) FROM training_programs)),
    ('employee_training', (SELECT count(*) FROM employee_training)),
    ('benefits', (SELECT count(*) FROM benefits)),
    ('employee_benefits', (SELECT count(*) FROM employee_benefits))
) AS counts (table_name, row_count)
