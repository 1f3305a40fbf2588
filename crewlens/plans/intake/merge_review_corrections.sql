WITH winners AS (
    SELECT review_id, employee_id, reviewer_id, review_date, review_period, score, comments
    FROM {{judged_submissions}}
    WHERE review_id IS NOT NULL AND verdict = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC, submission_id DESC) = 1
)
SELECT *, if(review_id IN (SELECT review_id FROM performance_reviews), 'updated', 'inserted') AS action FROM winners
UNION ALL
SELECT *, 'kept' FROM performance_reviews ANTI JOIN winners USING (review_id)
