-- Days with at least three shares or copies by a roster employee.
WITH {scored_events}, ro AS (SELECT DISTINCT * FROM employees),
d AS (
  SELECT employee_id, CAST(timestamp AS DATE) AS event_date, count(*) AS share_copy_events,
         sum(download_size_mb) AS total_mb, count(DISTINCT resource_type) AS unique_resources,
         max(rule_score) AS max_risk_score
  FROM scored WHERE action IN ('SHARE', 'COPY') GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT d.employee_id, ro.full_name, ro.department, event_date, share_copy_events, total_mb,
       unique_resources, max_risk_score
FROM d JOIN ro ON d.employee_id = ro.employee_id
ORDER BY share_copy_events DESC, d.employee_id, event_date
