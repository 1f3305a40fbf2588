SELECT department_name,
       count(*) FILTER (attrition = 'Yes') AS leavers,
       count(*) AS headcount,
       round(10000 * leavers / headcount) / 100 AS attrition_pct
FROM employees
JOIN departments USING (department_id)
GROUP BY department_name
ORDER BY attrition_pct DESC, department_name
