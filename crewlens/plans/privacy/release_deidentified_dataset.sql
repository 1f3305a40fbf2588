WITH banded AS (
    SELECT *, CASE WHEN years_at_company < 2 THEN '0-1' WHEN years_at_company < 5 THEN '2-4' ELSE '5+' END AS band
    FROM {{recent_training_flags}}
), whole AS (
    SELECT *, count(*) OVER (PARTITION BY department_name, job_title, band) >= 5 AS at_0 FROM banded
), by_job AS (
    SELECT *, at_0 OR count(*) OVER (PARTITION BY at_0, department_name, job_title) >= 5 AS by_1 FROM whole
), by_department AS (
    SELECT *, by_1 OR count(*) OVER (PARTITION BY by_1, department_name) >= 5 AS by_2 FROM by_job
)
SELECT CASE WHEN at_0 THEN 0 WHEN by_1 THEN 1 WHEN by_2 THEN 2 ELSE 3 END AS masked,
       CASE WHEN by_2 THEN department_name END AS department_name,
       CASE WHEN by_1 THEN job_title END AS job_title,
       CASE WHEN at_0 THEN band END AS tenure_band,
       attrit_flag, latest_perf_score, trainings_count, latest_engagement, latest_satisfaction
FROM by_department
QUALIFY by_2 OR count(*) OVER (PARTITION BY by_2) >= 5
