SELECT given.reviewer_id,
       received.score AS reviewer_latest_score,
       round(100 * sum(given.score) / count(given.score)) / 100 AS team_avg_score
FROM performance_reviews AS given
LEFT JOIN {{newest_reviews}} AS received ON received.employee_id = given.reviewer_id
WHERE given.reviewer_id IS NOT NULL
GROUP BY given.reviewer_id, received.score
ORDER BY sum(given.score) / count(given.score) DESC NULLS LAST, given.reviewer_id
