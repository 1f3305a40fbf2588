SELECT response_id, employee_id, response_date, engagement_score,
       round(100 * sum(engagement_score) OVER so_far / count(engagement_score) OVER so_far) / 100
           AS running_avg_engagement
FROM survey_responses
SEMI JOIN employees USING (employee_id)
WINDOW so_far AS (PARTITION BY employee_id ORDER BY response_date, response_id)
ORDER BY employee_id, response_date, response_id
