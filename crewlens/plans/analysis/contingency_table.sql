SELECT recent_training, count(*) FILTER (attrit_flag = 0) AS attrit_0, count(*) FILTER (attrit_flag = 1) AS attrit_1
FROM {{recent_training_flags}}
GROUP BY recent_training
