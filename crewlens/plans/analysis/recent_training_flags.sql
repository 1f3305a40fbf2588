SELECT *,
       EXISTS (FROM employee_training
               WHERE employee_id = features.employee_id AND enrollment_date >= DATE '2025-08-15' - 365)::INTEGER
           AS recent_training,
       coalesce(attrition = 'Yes', false)::INTEGER AS attrit_flag
FROM {{employee_features}} AS features
