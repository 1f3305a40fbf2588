SELECT employee_id,
       lower(format('{}.{}{}@example.com',
                    array_to_string(regexp_extract_all(first_name, '[A-Za-z]'), ''),
                    array_to_string(regexp_extract_all(last_name, '[A-Za-z]'), ''), employee_id)) AS email
FROM employees
