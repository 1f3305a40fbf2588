SELECT employee_id, job_id, job_level, monthly_income,
       count(*) OVER peer_group AS peers,
       median(monthly_income::DOUBLE) OVER peer_group AS peer_median,
       monthly_income / nullif(peer_median, 0) AS pay_ratio,
       100 * percent_rank() OVER (peer_group ORDER BY monthly_income) AS pay_percentile
FROM employees
WHERE job_id IS NOT NULL AND job_level IS NOT NULL AND monthly_income IS NOT NULL
WINDOW peer_group AS (PARTITION BY job_id, job_level)
