WITH observed AS {{department_months}},
calendar AS (
    SELECT department_name, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM observed
    GROUP BY department_name
), aged AS (
    SELECT department_name, calendar.month, date_diff('month', observed.month, calendar.month) AS age, n, total
    FROM calendar
    JOIN observed USING (department_name)
)
SELECT department_name, month,
       coalesce(max(n) FILTER (age = 0), 0) AS scored_reviews,
       max(total / n) FILTER (age = 0) AS avg_score,
       sum(total) FILTER (age IN (0, 1, 2)) / sum(n) FILTER (age IN (0, 1, 2)) AS rolling_avg_score,
       max(total / n) FILTER (age = 12) AS prior_year_avg_score
FROM aged
GROUP BY department_name, month
