WITH matched AS (
    SELECT employee_id, job_id AS stored,
           (SELECT min(job_roles.job_id) FROM hr_extract JOIN job_roles ON job_title = job_role
            WHERE employee_number = employee_id) AS found
    FROM employees
)
SELECT employee_id, coalesce(stored, found) AS job_id, stored IS NULL AND found IS NOT NULL AS repaired
FROM matched
