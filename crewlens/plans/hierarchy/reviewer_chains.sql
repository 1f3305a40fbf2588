WITH walks AS {{lead_walks}},
cuts AS (
    SELECT employee_id AS reached FROM walks GROUP BY employee_id HAVING min(walks.reached) = employee_id
), chains AS (
    SELECT employee_id, arg_min(reached, steps) AS lead_id,
           coalesce(max(reached) FILTER (reached IN (FROM cuts)), arg_max(reached, steps)) AS top_id,
           coalesce(max(steps) FILTER (reached IN (FROM cuts)), max(steps)) AS depth
    FROM walks
    WHERE employee_id NOT IN (FROM cuts)
    GROUP BY employee_id
)
SELECT employee_id, lead_id, coalesce(top_id, employee_id) AS top_id, coalesce(depth, 0)::INTEGER AS depth,
       coalesce(top_id, employee_id) IN (FROM cuts) AS ends_in_cycle
FROM employees
LEFT JOIN chains USING (employee_id)
