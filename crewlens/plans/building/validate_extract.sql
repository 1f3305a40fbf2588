SELECT employee_number, copies, verdict FROM {{judged_extract}}
