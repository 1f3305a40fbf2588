SELECT grouping(department_name, job_title, tenure_band)::INTEGER AS rolled_up, department_name, job_title, tenure_band,
       count(*) AS headcount, sum(attrit_flag)::BIGINT AS leavers, 100 * leavers / headcount AS attrition_pct
FROM {{labelled_employees}}
GROUP BY CUBE (department_name, job_title, tenure_band)
HAVING count(*) > 0
