-- Distinct log rows with calendar, sensitivity, VPN and department re-derived.
WITH ev AS (SELECT DISTINCT * FROM access_logs),
ro AS (SELECT DISTINCT * FROM employees),
rt AS (SELECT DISTINCT resource_type, sensitivity_level FROM resource_types)
SELECT ev.log_id, ev.employee_id, ro.department, ev.timestamp,
       CAST(ev.timestamp AS DATE) AS date,
       CAST(hour(ev.timestamp) AS INTEGER) AS hour,
       dayname(ev.timestamp) AS day_of_week,
       isodow(ev.timestamp) >= 6 AS is_weekend,
       (hour(ev.timestamp) < 9 OR hour(ev.timestamp) >= 18) AS is_after_hours,
       ev.resource_type, rt.sensitivity_level, ev.action, ev.location, ev.download_size_mb,
       ev.session_duration_min, ev.access_failed, ev.ip_address, ev.device_type,
       coalesce(ev.location = 'VPN', false) AS vpn_used
FROM ev
LEFT JOIN ro ON ev.employee_id = ro.employee_id
LEFT JOIN rt ON ev.resource_type = rt.resource_type
ORDER BY ev.log_id, ev.timestamp
