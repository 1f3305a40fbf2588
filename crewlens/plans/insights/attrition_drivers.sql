WITH cells AS (
    SELECT *,
           CASE WHEN factor NOT IN ('business_travel', 'department', 'education_field', 'gender', 'job_role',
                                    'marital_status', 'over18', 'over_time') THEN value::INTEGER END AS number
    FROM (SELECT attrition IS NOT DISTINCT FROM 'Yes' AS has_left,
                 COLUMNS(* EXCLUDE (attrition, employee_number, copies, verdict))::VARCHAR
          FROM {{judged_extract}} WHERE verdict = 'accepted')
    UNPIVOT INCLUDE NULLS (value FOR factor IN (COLUMNS(* EXCLUDE has_left)))
), banded AS (
    SELECT *,
           CASE WHEN number IS NOT NULL AND count(DISTINCT number) OVER whole > 10
                THEN (10 * (rank() OVER (whole ORDER BY number NULLS LAST) - 1) // count(number) OVER whole)::VARCHAR
                ELSE value END AS band
    FROM cells
    WINDOW whole AS (PARTITION BY factor)
), levels AS (
    SELECT factor, coalesce(min(number)::VARCHAR, band) AS level,
           count(*) AS headcount, count(*) FILTER (has_left) AS leavers
    FROM banded GROUP BY factor, band
), expected AS (
    SELECT *, headcount * sum(leavers) OVER whole / sum(headcount) OVER whole AS usual
    FROM levels WINDOW whole AS (PARTITION BY factor)
)
SELECT factor, level, headcount, leavers, 100 * leavers / headcount AS attrition_pct,
       CASE WHEN count(*) OVER whole > 1
            THEN sqrt(sum((leavers - usual) ** 2 * (1 / nullif(usual, 0) + 1 / nullif(headcount - usual, 0))) OVER whole
                      / sum(headcount) OVER whole) END AS cramers_v
FROM expected
WINDOW whole AS (PARTITION BY factor)
