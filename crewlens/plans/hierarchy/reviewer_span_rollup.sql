SELECT reached AS lead_id, count(*) FILTER (steps = 1) AS direct_reports, count(*) AS all_reports,
       count(*) FILTER (attrition = 'Yes') AS leavers, 100 * leavers / all_reports AS attrition_pct
FROM {{lead_walks}}
JOIN employees USING (employee_id)
WHERE reached <> employee_id
GROUP BY reached
