-- The expanded enrollments without their drawn programs, dates and statuses.
SELECT employee_number AS employee_id, unnest(generate_series(1, training_times_last_year))::INTEGER AS enrollment_no
FROM hr_extract
SEMI JOIN employees ON employee_id = employee_number
