WITH findings (table_name, column_name, checked, violations) AS (
    SELECT 'performance_reviews', 'employee_id', count(*),
           count(*) FILTER (employee_id NOT IN (SELECT employee_id FROM employees))
    FROM performance_reviews WHERE employee_id IS NOT NULL
    UNION ALL
    SELECT 'performance_reviews', 'reviewer_id', count(*),
           count(*) FILTER (reviewer_id NOT IN (SELECT employee_id FROM employees))
    FROM performance_reviews WHERE reviewer_id IS NOT NULL
    UNION ALL
    SELECT 'review_inbox', 'employee_id', count(*),
           count(*) FILTER (employee_id NOT IN (SELECT employee_id FROM employees))
    FROM review_inbox WHERE employee_id IS NOT NULL
    UNION ALL
    SELECT 'review_inbox', 'reviewer_id', count(*),
           count(*) FILTER (reviewer_id NOT IN (SELECT employee_id FROM employees))
    FROM review_inbox WHERE reviewer_id IS NOT NULL
    UNION ALL
    SELECT 'survey_responses', 'employee_id', count(*),
           count(*) FILTER (employee_id NOT IN (SELECT employee_id FROM employees))
    FROM survey_responses WHERE employee_id IS NOT NULL
    UNION ALL
    SELECT 'employee_training', 'employee_id', count(*),
           count(*) FILTER (employee_id NOT IN (SELECT employee_id FROM employees))
    FROM employee_training WHERE employee_id IS NOT NULL
    UNION ALL
    SELECT 'employee_benefits', 'employee_id', count(*),
           count(*) FILTER (employee_id NOT IN (SELECT employee_id FROM employees))
    FROM employee_benefits WHERE employee_id IS NOT NULL
    UNION ALL
    SELECT 'employees', 'department_id', count(*),
           count(*) FILTER (department_id NOT IN (SELECT department_id FROM departments))
    FROM employees WHERE department_id IS NOT NULL
    UNION ALL
    SELECT 'employees', 'job_id', count(*),
           count(*) FILTER (job_id NOT IN (SELECT job_id FROM job_roles))
    FROM employees WHERE job_id IS NOT NULL
    UNION ALL
    SELECT 'survey_responses', 'survey_id', count(*),
           count(*) FILTER (survey_id NOT IN (SELECT survey_id FROM surveys))
    FROM survey_responses WHERE survey_id IS NOT NULL
    UNION ALL
    SELECT 'employee_training', 'training_id', count(*),
           count(*) FILTER (training_id NOT IN (SELECT training_id FROM training_programs))
    FROM employee_training WHERE training_id IS NOT NULL
    UNION ALL
    SELECT 'employee_benefits', 'benefit_id', count(*),
           count(*) FILTER (benefit_id NOT IN (SELECT benefit_id FROM benefits))
    FROM employee_benefits WHERE benefit_id IS NOT NULL
)
FROM findings
