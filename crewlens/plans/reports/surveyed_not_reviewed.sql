SELECT DISTINCT employee_id
FROM survey_responses AS response
ANTI JOIN performance_reviews AS review ON review.employee_id IS NOT DISTINCT FROM response.employee_id
