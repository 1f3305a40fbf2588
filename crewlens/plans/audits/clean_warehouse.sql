WITH cells AS (
    SELECT 'employees' AS table_name, *
    FROM (SELECT employee_id AS row_id, COLUMNS('department_id|job_id|attrition')::VARCHAR FROM employees)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (department_id, job_id, attrition))
    UNION ALL
    SELECT 'performance_reviews', *
    FROM (SELECT review_id, COLUMNS(* EXCLUDE review_id)::VARCHAR FROM performance_reviews)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE review_id)))
    UNION ALL
    SELECT 'survey_responses', *
    FROM (SELECT response_id, COLUMNS(* EXCLUDE response_id)::VARCHAR FROM survey_responses)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE response_id)))
    UNION ALL
    SELECT 'employee_training', *
    FROM (SELECT record_id, COLUMNS(* EXCLUDE record_id)::VARCHAR FROM employee_training)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
    UNION ALL
    SELECT 'employee_benefits', *
    FROM (SELECT record_id, COLUMNS(* EXCLUDE record_id)::VARCHAR FROM employee_benefits)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
), parents AS (
    SELECT unnest(['employee_id', 'reviewer_id']) AS column_name, employee_id AS id FROM employees
    UNION ALL SELECT 'department_id', department_id FROM departments
    UNION ALL SELECT 'job_id', job_id FROM job_roles
    UNION ALL SELECT 'survey_id', survey_id FROM surveys
    UNION ALL SELECT 'training_id', training_id FROM training_programs
    UNION ALL SELECT 'benefit_id', benefit_id FROM benefits
), spellings(column_name, spelling) AS (
    VALUES ('attrition', 'Yes'), ('attrition', 'No'), ('status', 'Active'), ('status', 'Cancelled'),
           ('completion_status', 'Completed'), ('completion_status', 'In Progress'),
           ('completion_status', 'Not Started')
), fixed AS (
    SELECT table_name, row_id, c.column_name,
           CASE WHEN suffix(c.column_name, '_id') THEN 'reference'
                WHEN suffix(c.column_name, 'score') THEN 'score' ELSE 'label' END AS fix,
           old_value,
           CASE fix WHEN 'reference' THEN id::VARCHAR
                    WHEN 'score' THEN CASE WHEN old_value IN ('1', '2', '3', '4', '5') THEN old_value END
                    ELSE coalesce(spelling, old_value) END AS new_value
    FROM cells c
    LEFT JOIN parents p ON p.column_name = c.column_name AND id::VARCHAR = old_value
    LEFT JOIN spellings s ON s.column_name = c.column_name AND lower(spelling) = lower(trim(old_value, ' '))
                         AND strlen(spelling) = strlen(trim(old_value, ' '))
), firsts AS (
    SELECT table_name, row_id, min(row_id) OVER (PARTITION BY table_name, content) AS kept_id
    FROM (SELECT table_name, row_id, list(new_value ORDER BY column_name) AS content
          FROM fixed GROUP BY ALL HAVING count(new_value) FILTER (column_name = 'employee_id') > 0)
), repeats AS (
    FROM firsts WHERE row_id <> kept_id
)
FROM fixed ANTI JOIN repeats USING (table_name, row_id) WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT table_name, row_id,
       CASE table_name WHEN 'performance_reviews' THEN 'review_id' WHEN 'survey_responses' THEN 'response_id'
            ELSE 'record_id' END,
       'repeat', row_id::VARCHAR, kept_id::VARCHAR
FROM repeats
