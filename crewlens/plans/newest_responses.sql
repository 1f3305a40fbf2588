SELECT *
FROM survey_responses
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY response_date DESC, response_id DESC) = 1
