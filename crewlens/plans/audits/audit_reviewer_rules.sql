SELECT subject.department_id,
       CASE WHEN subject.employee_id IS NULL THEN 'unknown_employee'
            WHEN reviewer_id IS NULL THEN 'no_reviewer'
            WHEN author.employee_id IS NULL THEN 'unknown_reviewer'
            WHEN author.employee_id = subject.employee_id THEN 'self'
            WHEN (author.department_id = subject.department_id) IS NOT TRUE THEN 'other_department'
            WHEN (author.job_level > subject.job_level) IS NOT TRUE THEN 'not_senior'
            ELSE 'ok' END AS finding,
       count(*) AS reviews
FROM performance_reviews AS review
LEFT JOIN employees AS subject ON subject.employee_id = review.employee_id
LEFT JOIN employees AS author ON author.employee_id = review.reviewer_id
GROUP BY ALL
