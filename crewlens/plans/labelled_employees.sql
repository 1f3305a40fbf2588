SELECT *, CASE WHEN years_at_company < 2 THEN '0-1' WHEN years_at_company < 5 THEN '2-4' ELSE '5+' END AS tenure_band,
       coalesce(attrition = 'Yes', false)::INTEGER AS attrit_flag
FROM employees
LEFT JOIN departments USING (department_id)
LEFT JOIN job_roles USING (job_id)
