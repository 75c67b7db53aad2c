-- Roster employees with at least three failed accesses.
WITH {scored_events}, ro AS (SELECT DISTINCT * FROM employees),
f AS (
  SELECT employee_id, count(*) AS failed_attempts, count(DISTINCT CAST(timestamp AS DATE)) AS days_with_failures,
         count(DISTINCT ip_address) AS distinct_ips, count(DISTINCT resource_type) AS resources_attempted,
         max(timestamp) AS last_failure
  FROM scored WHERE access_failed GROUP BY employee_id HAVING count(*) >= 3
)
SELECT f.employee_id, ro.full_name, ro.department, failed_attempts, days_with_failures, distinct_ips,
       resources_attempted, last_failure
FROM f JOIN ro ON f.employee_id = ro.employee_id
ORDER BY failed_attempts DESC, f.employee_id
