WITH snapshots AS (
    SELECT employee_id, unnest(['2024-09-30', '2024-12-31', '2025-03-31', '2025-06-30'])::DATE AS snapshot_date
    FROM employees
)
SELECT employee_id, snapshot_date, score AS latest_perf_score,
       (SELECT count(*) FROM employee_training
        WHERE employee_id = snapshots.employee_id AND enrollment_date <= snapshot_date) AS trainings_count,
       engagement_score AS latest_engagement, satisfaction_score AS latest_satisfaction
FROM snapshots
LEFT JOIN LATERAL (SELECT score FROM performance_reviews
                   WHERE employee_id = snapshots.employee_id AND review_date <= snapshot_date
                   ORDER BY review_date DESC, review_id DESC LIMIT 1) ON true
LEFT JOIN LATERAL (SELECT engagement_score, satisfaction_score FROM survey_responses
                   WHERE employee_id = snapshots.employee_id AND response_date <= snapshot_date
                   ORDER BY response_date DESC, response_id DESC LIMIT 1) ON true
