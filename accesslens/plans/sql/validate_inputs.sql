-- Rows breaking each declared rule of the roster and the access log, repeats included.
WITH ids AS (SELECT DISTINCT employee_id FROM employees),
rdept AS (SELECT DISTINCT employee_id, department FROM employees),
rt AS (SELECT DISTINCT resource_type, sensitivity_level FROM resource_types),
emp AS (
  SELECT e.*, count(*) OVER (PARTITION BY e.employee_id) AS key_rows,
         (e.manager_id IS NOT NULL AND e.manager_id NOT IN (SELECT employee_id FROM ids)) AS orphan
  FROM employees e
),
lg AS (
  SELECT l.*, count(*) OVER (PARTITION BY l.log_id) AS key_rows,
         d.department AS d_department, rt.sensitivity_level AS d_sensitivity,
         rt.resource_type AS known_type,
         (l.employee_id IS NOT NULL AND l.employee_id NOT IN (SELECT employee_id FROM ids)) AS orphan
  FROM access_logs l
  LEFT JOIN rdept d ON l.employee_id = d.employee_id
  LEFT JOIN rt ON l.resource_type = rt.resource_type
)
SELECT 'employees' AS table_name, 'duplicate_key' AS rule, count_if(key_rows > 1) AS violations FROM emp
UNION ALL SELECT 'employees', 'null_value', count_if(employee_id IS NULL OR full_name IS NULL OR email IS NULL
  OR department IS NULL OR role IS NULL OR hire_date IS NULL OR employment_status IS NULL) FROM emp
UNION ALL SELECT 'employees', 'orphan_manager', count_if(orphan) FROM emp
UNION ALL SELECT 'employees', 'out_of_domain', count_if(
  (department IS NOT NULL AND department NOT IN ('Finance', 'Engineering', 'HR', 'Sales', 'Legal', 'Operations', 'IT'))
  OR (employment_status IS NOT NULL AND employment_status NOT IN ('Active', 'On_Leave', 'Terminating'))) FROM emp
UNION ALL SELECT 'access_logs', 'duplicate_key', count_if(key_rows > 1) FROM lg
UNION ALL SELECT 'access_logs', 'null_value', count_if(log_id IS NULL OR employee_id IS NULL OR department IS NULL
  OR timestamp IS NULL OR date IS NULL OR hour IS NULL OR day_of_week IS NULL OR is_weekend IS NULL
  OR is_after_hours IS NULL OR resource_type IS NULL OR sensitivity_level IS NULL OR action IS NULL
  OR location IS NULL OR download_size_mb IS NULL OR session_duration_min IS NULL OR access_failed IS NULL
  OR ip_address IS NULL OR device_type IS NULL OR vpn_used IS NULL) FROM lg
UNION ALL SELECT 'access_logs', 'orphan_employee', count_if(orphan) FROM lg
UNION ALL SELECT 'access_logs', 'out_of_domain', count_if(
  (resource_type IS NOT NULL AND known_type IS NULL)
  OR (sensitivity_level IS NOT NULL AND sensitivity_level NOT IN ('Highly Confidential', 'Confidential', 'Internal', 'Public'))
  OR (action IS NOT NULL AND action NOT IN ('VIEW', 'DOWNLOAD', 'EDIT', 'DELETE', 'SHARE', 'PRINT', 'COPY'))
  OR (location IS NOT NULL AND location NOT IN ('Office', 'Home', 'VPN', 'Unknown', 'Foreign_IP', 'Proxy'))
  OR (device_type IS NOT NULL AND device_type NOT IN ('Laptop', 'Desktop', 'Mobile', 'Unknown'))) FROM lg
UNION ALL SELECT 'access_logs', 'derived_mismatch', count_if(
  department IS DISTINCT FROM d_department
  OR date IS DISTINCT FROM CAST(timestamp AS DATE)
  OR hour IS DISTINCT FROM hour(timestamp)
  OR day_of_week IS DISTINCT FROM dayname(timestamp)
  OR is_weekend IS DISTINCT FROM (isodow(timestamp) >= 6)
  OR is_after_hours IS DISTINCT FROM (hour(timestamp) < 9 OR hour(timestamp) >= 18)
  OR sensitivity_level IS DISTINCT FROM d_sensitivity
  OR vpn_used IS DISTINCT FROM coalesce(location = 'VPN', false)) FROM lg
