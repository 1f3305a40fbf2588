SELECT date_trunc('month', review_date)::DATE AS month,
       round(100 * sum(score) / count(score)) / 100 AS avg_score,
       count(*) AS reviews
FROM (SELECT review_date, score FROM {{merge_review_corrections}}
      UNION ALL
      SELECT review_date, score FROM {{append_reviews}})
GROUP BY month
