SELECT department_name, avg_engagement,
       rank() OVER (ORDER BY avg_engagement DESC NULLS FIRST)::INTEGER AS engagement_rank
FROM {{department_sentiment}}
ORDER BY engagement_rank, department_name
