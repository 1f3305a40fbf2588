WITH offences (table_name, column_name, bad_value) AS (
    SELECT 'employees', 'attrition', attrition FROM employees WHERE attrition NOT IN ('Yes', 'No')
    UNION ALL
    SELECT 'performance_reviews', 'score', score::VARCHAR FROM performance_reviews WHERE score NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'performance_reviews', 'review_period', review_period FROM performance_reviews
    WHERE NOT regexp_full_match(review_period, '[0-9]{4}-(Q[1-4]|0[1-9]|1[0-2])')
    UNION ALL
    SELECT 'survey_responses', name, value::VARCHAR
    FROM survey_responses UNPIVOT (value FOR name IN (engagement_score, satisfaction_score))
    WHERE value NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'employee_training', 'completion_status', completion_status FROM employee_training
    WHERE completion_status NOT IN ('Completed', 'In Progress', 'Not Started')
    UNION ALL
    SELECT 'employee_benefits', 'status', status FROM employee_benefits WHERE status NOT IN ('Active', 'Cancelled')
)
SELECT table_name, column_name, bad_value, count(*) AS occurrences FROM offences GROUP BY ALL
