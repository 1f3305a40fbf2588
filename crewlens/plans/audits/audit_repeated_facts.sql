WITH contents (table_name, copies) AS (
    SELECT 'performance_reviews', n
    FROM (SELECT * EXCLUDE review_id, count(*) AS n FROM performance_reviews GROUP BY ALL)
    UNION ALL
    SELECT 'survey_responses', n
    FROM (SELECT * EXCLUDE response_id, count(*) AS n FROM survey_responses GROUP BY ALL)
    UNION ALL
    SELECT 'employee_training', n
    FROM (SELECT * EXCLUDE record_id, count(*) AS n FROM employee_training GROUP BY ALL)
    UNION ALL
    SELECT 'employee_benefits', n
    FROM (SELECT * EXCLUDE record_id, count(*) AS n FROM employee_benefits GROUP BY ALL)
    UNION ALL
    SELECT unnest(['performance_reviews', 'survey_responses', 'employee_training', 'employee_benefits']), 0
)
SELECT table_name, sum(copies)::BIGINT AS checked, sum(greatest(copies - 1, 0))::BIGINT AS repeats,
       max(copies) AS most_copies
FROM contents
GROUP BY table_name
