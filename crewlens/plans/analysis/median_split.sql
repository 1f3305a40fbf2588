SELECT employee_id, trainings_count, latest_perf_score,
       median(trainings_count) OVER () AS median_trainings,
       if(trainings_count > median_trainings, 'high', 'low') AS cohort
FROM {{employee_features}}
QUALIFY latest_perf_score IS NOT NULL
