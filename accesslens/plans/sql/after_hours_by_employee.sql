-- After-hours share of each roster employee's events.
WITH ev AS (SELECT DISTINCT * FROM access_logs), ro AS (SELECT DISTINCT * FROM employees)
SELECT ev.employee_id, ro.full_name, ro.department, count(*) AS total_events,
       count_if(coalesce(ev.is_after_hours, false)) AS after_hours_events,
       count_if(coalesce(ev.is_after_hours, false)) * 100.0 / count(*) AS after_hours_pct
FROM ev JOIN ro ON ev.employee_id = ro.employee_id
GROUP BY ev.employee_id, ro.full_name, ro.department ORDER BY ev.employee_id
