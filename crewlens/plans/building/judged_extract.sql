SELECT *,
       CASE WHEN employee_number IS NULL THEN 'missing_number'
            WHEN count(*) OVER (PARTITION BY employee_number) > 1 THEN 'conflicting_number'
            WHEN greatest(length(department), length(job_role), length(education_field)) > 100
                 OR greatest(length(gender), length(marital_status)) > 20
                 OR length(attrition) > 10 THEN 'too_long'
            ELSE 'accepted' END AS verdict
FROM (SELECT *, count(*) AS copies FROM hr_extract GROUP BY ALL)
