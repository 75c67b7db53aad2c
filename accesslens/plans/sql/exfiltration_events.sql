-- After-hours transfers of (highly) confidential data above 50 MB by roster employees.
WITH {scored_events}, ro AS (SELECT DISTINCT * FROM employees)
SELECT s.log_id, s.timestamp, s.employee_id, ro.full_name, ro.department, s.resource_type, s.action, s.location,
       (sign(s.download_size_mb) * floor(abs(s.download_size_mb) * 100 + 0.5) / 100 + 0.0) AS download_mb, s.rule_score
FROM scored s JOIN ro ON s.employee_id = ro.employee_id
WHERE s.is_after_hours AND s.sensitivity_level IN ('Confidential', 'Highly Confidential')
  AND s.action IN ('DOWNLOAD', 'COPY', 'SHARE') AND s.download_size_mb > 50
ORDER BY s.rule_score DESC, download_mb DESC, s.log_id
