SELECT department_name, avg(engagement_score) AS avg_engagement, avg(satisfaction_score) AS avg_satisfaction
FROM survey_responses
JOIN employees USING (employee_id)
JOIN departments USING (department_id)
GROUP BY ALL
ORDER BY department_name
