SELECT unnest(['years_at_company', 'monthly_income', 'latest_perf_score', 'trainings_count', 'latest_engagement',
               'latest_satisfaction']) AS column_name
