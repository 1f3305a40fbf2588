SELECT submission_id,
       (SELECT coalesce(max(review_id), 0) FROM performance_reviews) + row_number() OVER (ORDER BY submission_id)
           AS review_id,
       employee_id, reviewer_id, review_date, review_period, score, comments
FROM {{judged_submissions}} AS submission
WHERE submission.review_id IS NULL AND verdict = 'accepted'
