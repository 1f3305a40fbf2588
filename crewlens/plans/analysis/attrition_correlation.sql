SELECT column_name, count(value) AS n, nullif(corr(value, attrit_flag), 'NaN') AS r
FROM {{measure_names}}
LEFT JOIN {{measure_values}} USING (column_name)
GROUP BY column_name
