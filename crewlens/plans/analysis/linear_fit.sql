SELECT CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       count(*) AS n
FROM (SELECT trainings_count AS x, latest_perf_score AS y FROM {{employee_features}})
WHERE y IS NOT NULL
