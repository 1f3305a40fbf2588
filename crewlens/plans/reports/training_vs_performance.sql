SELECT employee_id, count(*) AS trainings,
       (SELECT round(100 * sum(score) / count(score)) / 100
        FROM performance_reviews AS review
        WHERE review.employee_id = enrollment.employee_id) AS avg_score
FROM employee_training AS enrollment
GROUP BY employee_id
ORDER BY trainings DESC, avg_score DESC NULLS FIRST, employee_id NULLS FIRST
