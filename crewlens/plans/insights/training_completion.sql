SELECT training_id, title,
       count(record_id) AS enrollments,
       count(*) FILTER (completion_status = 'Completed') AS completed,
       count(*) FILTER (completion_status = 'In Progress') AS in_progress,
       count(*) FILTER (completion_status = 'Not Started') AS not_started,
       100 * completed / nullif(enrollments, 0) AS completion_pct,
       completed * duration_hours AS hours_completed
FROM training_programs
LEFT JOIN (FROM employee_training WHERE enrollment_date <= DATE '2025-08-15') USING (training_id)
GROUP BY training_id, title, duration_hours
