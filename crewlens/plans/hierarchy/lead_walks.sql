-- Everyone who is reached from an employee by following leads, and in how many steps.
WITH RECURSIVE leads AS (
    SELECT employee_id, reviewer_id AS lead_id
    FROM {{newest_reviews}}
    SEMI JOIN employees USING (employee_id)
    WHERE reviewer_id <> employee_id AND reviewer_id IN (SELECT employee_id FROM employees)
), walks AS (
    SELECT employee_id, lead_id AS reached, [lead_id] AS path FROM leads
    UNION ALL
    SELECT walks.employee_id, lead_id, list_append(path, lead_id)
    FROM walks
    JOIN leads ON leads.employee_id = reached
    WHERE NOT list_contains(path, lead_id)
)
SELECT employee_id, reached, len(path) AS steps FROM walks
