-- Top 30 (roster employee, location) pairs among foreign, proxy or unknown locations.
WITH {scored_events}, ro AS (SELECT DISTINCT * FROM employees),
p AS (
  SELECT employee_id, location, count(*) AS event_count, (sign(avg(rule_score)) * floor(abs(avg(rule_score)) * 100 + 0.5) / 100 + 0.0) AS avg_risk_score,
         sum(download_size_mb) AS total_mb, count(DISTINCT ip_address) AS distinct_ips,
         min(timestamp) AS first_seen, max(timestamp) AS last_seen
  FROM scored WHERE location IN ('Foreign_IP', 'Proxy', 'Unknown') GROUP BY employee_id, location
)
SELECT p.employee_id, ro.full_name, ro.department, p.location, event_count, avg_risk_score, total_mb,
       distinct_ips, first_seen, last_seen
FROM p JOIN ro ON p.employee_id = ro.employee_id
ORDER BY event_count DESC, p.employee_id, p.location LIMIT 30
