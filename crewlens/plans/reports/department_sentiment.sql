SELECT department_name,
       round(100 * sum(engagement_score) / count(engagement_score)) / 100 AS avg_engagement,
       round(100 * sum(satisfaction_score) / count(satisfaction_score)) / 100 AS avg_satisfaction,
       count(*) AS responses
FROM survey_responses
JOIN employees USING (employee_id)
JOIN departments USING (department_id)
GROUP BY department_name
ORDER BY avg_engagement DESC NULLS FIRST, avg_satisfaction DESC NULLS FIRST, department_name
