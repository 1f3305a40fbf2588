WITH findings (table_name, column_name, max_length, longest, violations) AS (
    SELECT 'employees', 'email', 120, max(n)::INTEGER, count(*) FILTER (n > 120)
    FROM (SELECT length(email) AS n FROM employees)
    UNION ALL
    SELECT 'departments', 'department_name', 100, max(n)::INTEGER, count(*) FILTER (n > 100)
    FROM (SELECT length(department_name) AS n FROM departments)
    UNION ALL
    SELECT 'job_roles', 'job_title', 100, max(n)::INTEGER, count(*) FILTER (n > 100)
    FROM (SELECT length(job_title) AS n FROM job_roles)
    UNION ALL
    SELECT 'employees', 'education_field', 100, max(n)::INTEGER, count(*) FILTER (n > 100)
    FROM (SELECT length(education_field) AS n FROM employees)
    UNION ALL
    SELECT 'training_programs', 'title', 100, max(n)::INTEGER, count(*) FILTER (n > 100)
    FROM (SELECT length(title) AS n FROM training_programs)
    UNION ALL
    SELECT 'training_programs', 'topic', 100, max(n)::INTEGER, count(*) FILTER (n > 100)
    FROM (SELECT length(topic) AS n FROM training_programs)
    UNION ALL
    SELECT 'benefits', 'benefit_name', 100, max(n)::INTEGER, count(*) FILTER (n > 100)
    FROM (SELECT length(benefit_name) AS n FROM benefits)
    UNION ALL
    SELECT 'hr_extract', 'department', 100, max(n)::INTEGER, count(*) FILTER (n > 100)
    FROM (SELECT length(department) AS n FROM hr_extract)
    UNION ALL
    SELECT 'hr_extract', 'job_role', 100, max(n)::INTEGER, count(*) FILTER (n > 100)
    FROM (SELECT length(job_role) AS n FROM hr_extract)
    UNION ALL
    SELECT 'hr_extract', 'education_field', 100, max(n)::INTEGER, count(*) FILTER (n > 100)
    FROM (SELECT length(education_field) AS n FROM hr_extract)
    UNION ALL
    SELECT 'employees', 'first_name', 50, max(n)::INTEGER, count(*) FILTER (n > 50)
    FROM (SELECT length(first_name) AS n FROM employees)
    UNION ALL
    SELECT 'employees', 'last_name', 50, max(n)::INTEGER, count(*) FILTER (n > 50)
    FROM (SELECT length(last_name) AS n FROM employees)
    UNION ALL
    SELECT 'surveys', 'survey_type', 50, max(n)::INTEGER, count(*) FILTER (n > 50)
    FROM (SELECT length(survey_type) AS n FROM surveys)
    UNION ALL
    SELECT 'benefits', 'benefit_type', 50, max(n)::INTEGER, count(*) FILTER (n > 50)
    FROM (SELECT length(benefit_type) AS n FROM benefits)
    UNION ALL
    SELECT 'employees', 'gender', 20, max(n)::INTEGER, count(*) FILTER (n > 20)
    FROM (SELECT length(gender) AS n FROM employees)
    UNION ALL
    SELECT 'employees', 'marital_status', 20, max(n)::INTEGER, count(*) FILTER (n > 20)
    FROM (SELECT length(marital_status) AS n FROM employees)
    UNION ALL
    SELECT 'hr_extract', 'gender', 20, max(n)::INTEGER, count(*) FILTER (n > 20)
    FROM (SELECT length(gender) AS n FROM hr_extract)
    UNION ALL
    SELECT 'hr_extract', 'marital_status', 20, max(n)::INTEGER, count(*) FILTER (n > 20)
    FROM (SELECT length(marital_status) AS n FROM hr_extract)
    UNION ALL
    SELECT 'performance_reviews', 'review_period', 20, max(n)::INTEGER, count(*) FILTER (n > 20)
    FROM (SELECT length(review_period) AS n FROM performance_reviews)
    UNION ALL
    SELECT 'review_inbox', 'review_period', 20, max(n)::INTEGER, count(*) FILTER (n > 20)
    FROM (SELECT length(review_period) AS n FROM review_inbox)
    UNION ALL
    SELECT 'employee_training', 'completion_status', 20, max(n)::INTEGER, count(*) FILTER (n > 20)
    FROM (SELECT length(completion_status) AS n FROM employee_training)
    UNION ALL
    SELECT 'employee_benefits', 'status', 20, max(n)::INTEGER, count(*) FILTER (n > 20)
    FROM (SELECT length(status) AS n FROM employee_benefits)
    UNION ALL
    SELECT 'employees', 'attrition', 10, max(n)::INTEGER, count(*) FILTER (n > 10)
    FROM (SELECT length(attrition) AS n FROM employees)
    UNION ALL
    SELECT 'hr_extract', 'attrition', 10, max(n)::INTEGER, count(*) FILTER (n > 10)
    FROM (SELECT length(attrition) AS n FROM hr_extract)
)
FROM findings
