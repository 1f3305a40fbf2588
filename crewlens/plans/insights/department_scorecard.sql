WITH staff AS (
    SELECT department_name, count(*) AS headcount, 100 * avg(attrit_flag) AS attrition_pct,
           avg(latest_perf_score) AS avg_latest_score, 100 * avg(recent_training) AS trained_pct,
           100 * avg(EXISTS (FROM employee_benefits
                             WHERE employee_id = flags.employee_id AND status = 'Active')::INTEGER) AS benefit_pct
    FROM {{recent_training_flags}} AS flags
    GROUP BY department_name
)
SELECT department_id, department_name, coalesce(headcount, 0) AS headcount, attrition_pct, avg_engagement,
       avg_satisfaction, avg_latest_score, trained_pct, benefit_pct
FROM departments
LEFT JOIN staff USING (department_name)
LEFT JOIN {{department_kpis}} USING (department_name)
