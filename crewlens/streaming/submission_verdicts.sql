SELECT submission_id, if(review_id IS NULL, 'new', 'correction') AS kind, employee_id, review_date, score, verdict
FROM {{judged_submissions}}
