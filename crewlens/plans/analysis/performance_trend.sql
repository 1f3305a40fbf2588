SELECT date_trunc('month', review_date)::DATE AS month, avg(score) AS avg_score
FROM performance_reviews
GROUP BY month
ORDER BY month
