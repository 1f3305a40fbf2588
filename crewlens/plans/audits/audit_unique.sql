WITH findings (table_name, column_name, checked, violations) AS (
    SELECT 'departments', 'department_id', count(department_id) AS n, n - count(DISTINCT department_id)
    FROM departments
    UNION ALL
    SELECT 'job_roles', 'job_id', count(job_id) AS n, n - count(DISTINCT job_id)
    FROM job_roles
    UNION ALL
    SELECT 'employees', 'employee_id', count(employee_id) AS n, n - count(DISTINCT employee_id)
    FROM employees
    UNION ALL
    SELECT 'performance_reviews', 'review_id', count(review_id) AS n, n - count(DISTINCT review_id)
    FROM performance_reviews
    UNION ALL
    SELECT 'surveys', 'survey_id', count(survey_id) AS n, n - count(DISTINCT survey_id)
    FROM surveys
    UNION ALL
    SELECT 'survey_responses', 'response_id', count(response_id) AS n, n - count(DISTINCT response_id)
    FROM survey_responses
    UNION ALL
    SELECT 'training_programs', 'training_id', count(training_id) AS n, n - count(DISTINCT training_id)
    FROM training_programs
    UNION ALL
    SELECT 'employee_training', 'record_id', count(record_id) AS n, n - count(DISTINCT record_id)
    FROM employee_training
    UNION ALL
    SELECT 'benefits', 'benefit_id', count(benefit_id) AS n, n - count(DISTINCT benefit_id)
    FROM benefits
    UNION ALL
    SELECT 'employee_benefits', 'record_id', count(record_id) AS n, n - count(DISTINCT record_id)
    FROM employee_benefits
    UNION ALL
    SELECT 'departments', 'department_name', count(department_name) AS n, n - count(DISTINCT department_name)
    FROM departments
    UNION ALL
    SELECT 'job_roles', 'job_title', count(job_title) AS n, n - count(DISTINCT job_title)
    FROM job_roles
    UNION ALL
    SELECT 'hr_extract', 'employee_number', count(employee_number) AS n, n - count(DISTINCT employee_number)
    FROM hr_extract
    UNION ALL
    SELECT 'review_inbox', 'submission_id', count(submission_id) AS n, n - count(DISTINCT submission_id)
    FROM review_inbox
)
FROM findings
