WITH findings (table_name, column_name, checked, violations) AS (
    SELECT 'departments', 'department_id', count(*), count(*) - count(department_id) FROM departments
    UNION ALL
    SELECT 'job_roles', 'job_id', count(*), count(*) - count(job_id) FROM job_roles
    UNION ALL
    SELECT 'employees', 'employee_id', count(*), count(*) - count(employee_id) FROM employees
    UNION ALL
    SELECT 'performance_reviews', 'review_id', count(*), count(*) - count(review_id) FROM performance_reviews
    UNION ALL
    SELECT 'surveys', 'survey_id', count(*), count(*) - count(survey_id) FROM surveys
    UNION ALL
    SELECT 'survey_responses', 'response_id', count(*), count(*) - count(response_id) FROM survey_responses
    UNION ALL
    SELECT 'training_programs', 'training_id', count(*), count(*) - count(training_id) FROM training_programs
    UNION ALL
    SELECT 'employee_training', 'record_id', count(*), count(*) - count(record_id) FROM employee_training
    UNION ALL
    SELECT 'benefits', 'benefit_id', count(*), count(*) - count(benefit_id) FROM benefits
    UNION ALL
    SELECT 'employee_benefits', 'record_id', count(*), count(*) - count(record_id) FROM employee_benefits
    UNION ALL
    SELECT 'departments', 'department_name', count(*), count(*) - count(department_name) FROM departments
    UNION ALL
    SELECT 'job_roles', 'job_title', count(*), count(*) - count(job_title) FROM job_roles
    UNION ALL
    SELECT 'employees', 'first_name', count(*), count(*) - count(first_name) FROM employees
    UNION ALL
    SELECT 'employees', 'last_name', count(*), count(*) - count(last_name) FROM employees
    UNION ALL
    SELECT 'performance_reviews', 'review_date', count(*), count(*) - count(review_date) FROM performance_reviews
    UNION ALL
    SELECT 'surveys', 'survey_type', count(*), count(*) - count(survey_type) FROM surveys
    UNION ALL
    SELECT 'survey_responses', 'response_date', count(*), count(*) - count(response_date) FROM survey_responses
    UNION ALL
    SELECT 'training_programs', 'title', count(*), count(*) - count(title) FROM training_programs
    UNION ALL
    SELECT 'benefits', 'benefit_name', count(*), count(*) - count(benefit_name) FROM benefits
    UNION ALL
    SELECT 'employee_training', 'enrollment_date', count(*), count(*) - count(enrollment_date) FROM employee_training
    UNION ALL
    SELECT 'employee_benefits', 'enrollment_date', count(*), count(*) - count(enrollment_date) FROM employee_benefits
    UNION ALL
    SELECT 'hr_extract', 'employee_number', count(*), count(*) - count(employee_number) FROM hr_extract
    UNION ALL
    SELECT 'review_inbox', 'review_date', count(*), count(*) - count(review_date) FROM review_inbox
)
FROM findings
