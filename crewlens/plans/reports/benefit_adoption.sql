SELECT benefit_name,
       count(record_id) AS total_enrollments,
       count(*) FILTER (status = 'Active') AS active_enrollments,
       round(10000 * active_enrollments / nullif(total_enrollments, 0)) / 100 AS active_pct
FROM benefits
LEFT JOIN employee_benefits USING (benefit_id)
GROUP BY benefit_name
ORDER BY total_enrollments DESC, benefit_name
