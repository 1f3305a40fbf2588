WITH grid AS (
    SELECT employee_id,
           unnest(generate_series(DATE '2024-02-01', DATE '2025-08-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM employees
)
SELECT employee_id, month_start, count(review_id) AS reviews
FROM grid
LEFT JOIN (SELECT *, date_trunc('month', review_date)::DATE AS month_start FROM performance_reviews)
    USING (employee_id, month_start)
GROUP BY ALL
