SELECT row_number() OVER (ORDER BY job_role) AS job_id, job_role AS job_title
FROM hr_extract
WHERE job_role IS NOT NULL
GROUP BY job_role
