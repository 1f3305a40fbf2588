SELECT date_trunc('month', review_date)::DATE AS month,
       round(100 * sum(score) / count(score)) / 100 AS avg_score,
       count(*) AS reviews
FROM performance_reviews
GROUP BY month
ORDER BY month
