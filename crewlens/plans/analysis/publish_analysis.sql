FROM (VALUES
    ('analytic_dataset_rows', (SELECT count(*) FROM {{employee_features}})),
    ('dept_kpis_rows', (SELECT count(*) FROM {{department_kpis}})),
    ('performance_trend_monthly_rows', (SELECT count(*) FROM {{performance_trend}})),
    ('correlations_rows', (SELECT count(*) FROM {{correlation_matrix}})),
    ('t_stat', (SELECT t_stat FROM {{welch_t_test}})),
    ('t_p_value', (SELECT p_value FROM {{welch_t_test}})),
    ('chi2', (SELECT chi2 FROM {{chi_square_test}})),
    ('chi2_p_value', (SELECT p_value FROM {{chi_square_test}})),
    ('slope', (SELECT slope FROM {{linear_fit}})),
    ('intercept', (SELECT intercept FROM {{linear_fit}}))
) AS published (metric, value)
