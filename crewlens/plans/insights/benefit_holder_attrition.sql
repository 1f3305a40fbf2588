WITH staff AS {{labelled_employees}},
holdings AS (
    SELECT employee_id, benefit_id AS held
    FROM employee_benefits
    GROUP BY employee_id, benefit_id
    HAVING last(status ORDER BY enrollment_date, record_id) = 'Active'
)
SELECT benefit_id, benefit_name,
       (SELECT count(*) FROM staff JOIN holdings USING (employee_id) WHERE held = benefit_id) AS holders,
       (SELECT 100 * avg(attrit_flag) FROM staff JOIN holdings USING (employee_id)
        WHERE held = benefit_id) AS holder_attrition_pct,
       (SELECT 100 * avg(attrit_flag) FROM staff
        WHERE NOT EXISTS (FROM holdings WHERE employee_id = staff.employee_id AND held = benefit_id))
           AS other_attrition_pct
FROM benefits
