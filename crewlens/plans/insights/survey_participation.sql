WITH cells AS (
    SELECT department_id, department_name, unnest((SELECT list(survey_id) FROM surveys)) AS survey_id FROM departments
)
SELECT cells.survey_id, department_name,
       count(DISTINCT employees.employee_id) AS headcount,
       count(response_id) AS responses,
       count(DISTINCT response.employee_id) AS responders,
       100 * responders / nullif(headcount, 0) AS participation_pct
FROM cells
LEFT JOIN employees USING (department_id)
LEFT JOIN survey_responses AS response
    ON response.employee_id = employees.employee_id AND response.survey_id = cells.survey_id
GROUP BY cells.survey_id, department_id, department_name
