WITH years AS (
    SELECT department_name, years_at_company,
           sum(count(*)) OVER (PARTITION BY department_name ORDER BY years_at_company DESC)::BIGINT AS at_risk,
           sum(attrit_flag)::BIGINT AS leavers
    FROM {{labelled_employees}}
    WHERE department_name IS NOT NULL AND years_at_company >= 0
    GROUP BY department_name, years_at_company
)
SELECT *, product(1 - leavers / at_risk) OVER (PARTITION BY department_name ORDER BY years_at_company) AS retention
FROM years
