-- Events of roster employees above 100 MB, largest first.
WITH {scored_events}, ro AS (SELECT DISTINCT * FROM employees)
SELECT s.log_id, s.employee_id, ro.full_name, ro.department, s.timestamp, s.resource_type, s.sensitivity_level,
       s.action, s.location, (sign(s.download_size_mb) * floor(abs(s.download_size_mb) * 100 + 0.5) / 100 + 0.0) AS download_size_mb, s.rule_score, s.is_after_hours,
       s.ip_address
FROM scored s JOIN ro ON s.employee_id = ro.employee_id
WHERE s.download_size_mb > 100
ORDER BY download_size_mb DESC, s.log_id, s.timestamp
