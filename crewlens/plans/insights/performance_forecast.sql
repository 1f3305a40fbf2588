WITH points AS (
    SELECT department_name, 12 * year(month) + month(month) AS x, total / n AS y
    FROM {{department_months}}
    WHERE month < DATE '2025-08-01'
), lines AS (
    SELECT department_name, count(*)::INTEGER AS months_used, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept, unnest(['2025-09-01', '2025-10-01', '2025-11-01'])::DATE AS month
    FROM points
    GROUP BY department_name
    HAVING count(*) >= 2
)
SELECT department_name, month, months_used,
       intercept + slope * (12 * year(month) + month(month)) AS trend_score,
       trend_score + coalesce(avg(y - intercept - slope * x) FILTER (x % 12 = month(month) % 12), 0) AS forecast_score
FROM lines
JOIN points USING (department_name)
GROUP BY department_name, month, months_used, intercept, slope
