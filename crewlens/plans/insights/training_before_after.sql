WITH scored AS (
    FROM performance_reviews WHERE score IS NOT NULL
), completed AS (
    SELECT record_id, training_id,
           (SELECT score FROM scored WHERE employee_id = enrollment.employee_id AND review_date <= enrollment_date
            ORDER BY review_date DESC, review_id DESC LIMIT 1) AS score_before,
           (SELECT score FROM scored WHERE employee_id = enrollment.employee_id AND review_date > enrollment_date
            ORDER BY review_date, review_id LIMIT 1) AS score_after
    FROM employee_training AS enrollment
    WHERE completion_status = 'Completed'
)
SELECT training_id, title, count(record_id) AS completions, count(score_before < score_after) AS pairs,
       avg(score_before) FILTER (score_after IS NOT NULL) AS avg_before,
       avg(score_after) FILTER (score_before IS NOT NULL) AS avg_after,
       count(*) FILTER (score_before < score_after) AS improved
FROM training_programs
LEFT JOIN completed USING (training_id)
GROUP BY training_id, title
