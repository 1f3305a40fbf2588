-- The columns of the build's summary that involve no draw.
SELECT employee_number AS employee_id,
       if(department IS NULL, NULL, dense_rank() OVER (ORDER BY department)) AS department_id,
       department AS department_name,
       if(job_role IS NULL, NULL, dense_rank() OVER (ORDER BY job_role)) AS job_id,
       job_role AS job_title,
       environment_satisfaction AS engagement_score,
       job_satisfaction AS satisfaction_score,
       performance_rating AS initial_score,
       greatest(training_times_last_year, 0)::BIGINT AS training_rows
FROM {{judged_extract}}
WHERE verdict = 'accepted'
