-- One row per employee_id, values as stored.
SELECT DISTINCT employee_id, full_name, email, department, role, hire_date, manager_id, employment_status
FROM employees
ORDER BY employee_id
