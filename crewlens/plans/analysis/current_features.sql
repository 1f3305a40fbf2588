SELECT employee_id, review_id AS latest_review_id, latest_perf_score, trainings_count,
       response_id AS latest_response_id, latest_engagement, latest_satisfaction
FROM {{employee_features}}
LEFT JOIN {{newest_reviews}} USING (employee_id)
LEFT JOIN {{newest_responses}} USING (employee_id)
