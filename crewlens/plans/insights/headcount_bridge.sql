WITH stored AS (
    SELECT employee_id, department_name, attrition, monthly_income FROM {{labelled_employees}}
), incoming AS (
    SELECT employee_number AS employee_id, department AS department_name, attrition, monthly_income
    FROM {{judged_extract}} WHERE verdict = 'accepted'
), active AS (
    FROM (SELECT true AS is_before, * FROM stored
          UNION ALL SELECT false, * FROM incoming
          UNION ALL SELECT false, * FROM stored ANTI JOIN incoming USING (employee_id))
    WHERE attrition IS DISTINCT FROM 'Yes'
), moves AS (
    SELECT here.*,
           there.employee_id IS NULL AS is_alone,
           there.employee_id IS NOT NULL AND here.department_name IS DISTINCT FROM there.department_name AS has_moved
    FROM active here
    LEFT JOIN active there ON here.employee_id = there.employee_id AND here.is_before <> there.is_before
)
SELECT department_name,
       count(*) FILTER (is_before) AS opening,
       count(*) FILTER (NOT is_before AND is_alone) AS joiners,
       count(*) FILTER (NOT is_before AND has_moved) AS transfers_in,
       count(*) FILTER (is_before AND is_alone) AS leavers,
       count(*) FILTER (is_before AND has_moved) AS transfers_out,
       count(*) FILTER (NOT is_before) AS closing,
       coalesce(sum(monthly_income) FILTER (is_before), 0)::BIGINT AS opening_payroll,
       coalesce(sum(monthly_income) FILTER (NOT is_before), 0)::BIGINT AS closing_payroll
FROM moves
GROUP BY department_name
