SELECT employee_id, department_name, job_title, years_at_company, monthly_income, attrition,
       score AS latest_perf_score,
       (SELECT count(*) FROM employee_training WHERE employee_id = staff.employee_id) AS trainings_count,
       engagement_score AS latest_engagement,
       satisfaction_score AS latest_satisfaction
FROM {{labelled_employees}} AS staff
LEFT JOIN {{newest_reviews}} USING (employee_id)
LEFT JOIN {{newest_responses}} USING (employee_id)
