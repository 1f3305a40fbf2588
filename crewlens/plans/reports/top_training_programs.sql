SELECT title, count(record_id) AS enrollments
FROM training_programs
LEFT JOIN employee_training USING (training_id)
GROUP BY title
ORDER BY enrollments DESC, title
LIMIT 5
