-- The loaded survey responses without their drawn dates.
SELECT employee_number AS employee_id,
       (SELECT min(survey_id) FROM surveys
        WHERE survey_type = 'Engagement' AND survey_quarter = 3 AND survey_year = 2025) AS survey_id,
       environment_satisfaction AS engagement_score,
       job_satisfaction AS satisfaction_score
FROM hr_extract
SEMI JOIN employees ON employee_id = employee_number
WHERE survey_id IS NOT NULL
