SELECT employee_id, attrit_flag, column_name, value::DOUBLE AS value
FROM {{recent_training_flags}}
UNPIVOT (value FOR column_name IN (years_at_company, monthly_income, latest_perf_score, trainings_count,
                                   latest_engagement, latest_satisfaction))
