-- Events from 2024-03-01 to before 2024-06-01 of Finance or HR roster employees whose name contains 'ka'.
WITH ev AS (SELECT DISTINCT * FROM access_logs), ro AS (SELECT DISTINCT * FROM employees),
chosen AS (SELECT employee_id FROM ro WHERE department IN ('Finance', 'HR') AND contains(lower(full_name), 'ka'))
SELECT ev.* FROM ev
WHERE ev.employee_id IN (SELECT employee_id FROM chosen)
  AND ev.timestamp >= TIMESTAMP '2024-03-01 00:00:00' AND ev.timestamp < TIMESTAMP '2024-06-01 00:00:00'
ORDER BY ev.log_id, ev.timestamp
