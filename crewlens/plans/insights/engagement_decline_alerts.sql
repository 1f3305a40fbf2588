SELECT employee_id, response_date, engagement_score AS latest_engagement,
       avg(engagement_score) OVER earlier AS earlier_avg,
       count(*) OVER earlier AS earlier_responses
FROM survey_responses
JOIN employees USING (employee_id)
WHERE engagement_score IS NOT NULL AND attrition IS DISTINCT FROM 'Yes'
WINDOW earlier AS (PARTITION BY employee_id ORDER BY response_date, response_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY earlier_responses + 1 = count(*) OVER (PARTITION BY employee_id) AND earlier_avg >= engagement_score + 1.0
