SELECT job_title, tenure_band,
       round(100 * sum(engagement_score) / count(engagement_score)) / 100 AS avg_engagement,
       count(*) AS responses
FROM survey_responses
JOIN {{labelled_employees}} USING (employee_id)
WHERE job_title IS NOT NULL
GROUP BY ALL
ORDER BY job_title, tenure_band
