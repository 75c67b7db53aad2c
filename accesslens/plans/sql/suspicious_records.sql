-- Events of roster employees with a rule score of at least 70.
WITH {scored_events}, ro AS (SELECT DISTINCT * FROM employees)
SELECT s.log_id, s.employee_id, ro.full_name, ro.department, s.timestamp, s.resource_type, s.action, s.location,
       s.download_size_mb, s.rule_score
FROM scored s JOIN ro ON s.employee_id = ro.employee_id
WHERE s.rule_score >= 70
ORDER BY s.log_id, s.timestamp
