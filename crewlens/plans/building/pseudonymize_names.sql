WITH pooled AS (
    SELECT *, first_name GLOB '[Ff][Ii][Rr][Ss][Tt]*' OR last_name GLOB '[Ll][Aa][Ss][Tt]*' AS renamed,
           CASE lower(gender) WHEN 'female' THEN 'Fe' WHEN 'male' THEN 'Ma' ELSE 'Ne' END AS stem,
           [chr((97 + k // 10)::INTEGER) || chr((97 + k % 10)::INTEGER)
            FOR k IN [((employee_id - 1) % size + size) % size FOR size IN [if(stem = 'Ne', 20, 30), 40]]] AS codes
    FROM employees
)
SELECT employee_id,
       if(renamed, stem || '-' || codes[1], first_name) AS first_name,
       if(renamed, 'O''' || codes[2], last_name) AS last_name,
       if(renamed, lower(stem) || codes[1] || '.o' || codes[2] || employee_id || '@example.com', email) AS email,
       renamed
FROM pooled
