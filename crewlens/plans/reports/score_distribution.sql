SELECT coalesce(score::VARCHAR, 'ALL') AS score_bucket, count(*) AS cnt
FROM performance_reviews
GROUP BY GROUPING SETS ((score), ())
ORDER BY score_bucket, cnt
