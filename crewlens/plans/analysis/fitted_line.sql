WITH points AS (
    SELECT unnest(range(50))::INTEGER AS i, min(trainings_count) AS a, max(trainings_count) AS b
    FROM {{scatter_counts}}
), line AS {{linear_fit}}
SELECT i, a + i * (b - a) / 49 AS x, (SELECT intercept FROM line) + (SELECT slope FROM line) * x AS y_hat
FROM points
WHERE a < b
