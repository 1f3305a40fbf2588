WITH observed AS {{measure_values}},
cells AS (
    SELECT x.column_name, y.column_name AS other, nullif(corr(x.value, y.value), 'NaN') AS r
    FROM observed AS x
    JOIN observed AS y USING (employee_id)
    GROUP BY ALL
)
SELECT column_name,
       max(r) FILTER (other = 'years_at_company') AS years_at_company,
       max(r) FILTER (other = 'monthly_income') AS monthly_income,
       max(r) FILTER (other = 'latest_perf_score') AS latest_perf_score,
       max(r) FILTER (other = 'trainings_count') AS trainings_count,
       max(r) FILTER (other = 'latest_engagement') AS latest_engagement,
       max(r) FILTER (other = 'latest_satisfaction') AS latest_satisfaction
FROM {{measure_names}}
LEFT JOIN cells USING (column_name)
GROUP BY column_name
