WITH mentions AS (
    SELECT 'employees' AS table_name, employee_id AS owner, NULL::BIGINT AS link FROM employees
    UNION ALL SELECT 'performance_reviews', employee_id, reviewer_id FROM performance_reviews
    UNION ALL SELECT 'survey_responses', NULL, employee_id FROM survey_responses
    UNION ALL SELECT 'employee_training', employee_id, NULL FROM employee_training
    UNION ALL SELECT 'employee_benefits', employee_id, NULL FROM employee_benefits
    UNION ALL SELECT 'review_inbox', employee_id, reviewer_id FROM review_inbox
    UNION ALL SELECT 'hr_extract', employee_number, NULL FROM hr_extract
), leavers AS (
    SELECT employee_id FROM employees WHERE attrition = 'Yes'
), judged AS (
    SELECT *,
           EXISTS (FROM leavers WHERE employee_id = owner) AS is_deleted,
           EXISTS (FROM leavers WHERE employee_id = link) AS is_unlinked
    FROM mentions
), named AS (
    SELECT table_name, owner AS person FROM judged WHERE NOT is_deleted
    UNION SELECT table_name, link FROM judged WHERE NOT is_deleted AND NOT is_unlinked
)
SELECT t.table_name,
       count(*) FILTER (is_deleted) AS deleted,
       count(*) FILTER (is_unlinked AND NOT is_deleted) AS unlinked,
       count(*) FILTER (NOT is_deleted) AS row_count,
       (SELECT count(person) FROM named WHERE named.table_name = t.table_name) AS people
FROM (VALUES ('employees'), ('performance_reviews'), ('survey_responses'), ('employee_training'),
             ('employee_benefits'), ('review_inbox'), ('hr_extract')) t(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY t.table_name
