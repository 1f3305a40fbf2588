SELECT trainings_count, latest_perf_score, count(*) AS n
FROM {{employee_features}}
WHERE latest_perf_score IS NOT NULL
GROUP BY ALL
