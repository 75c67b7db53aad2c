-- Deletions per roster employee.
WITH {scored_events}, ro AS (SELECT DISTINCT * FROM employees),
d AS (
  SELECT employee_id, count(*) AS delete_count, count(DISTINCT resource_type) AS resources_deleted,
         count_if(coalesce(sensitivity_level = 'Highly Confidential', false)) AS confidential_deletes,
         count_if(coalesce(is_after_hours, false)) AS after_hours_deletes,
         max(timestamp) AS last_delete_event, (sign(avg(rule_score)) * floor(abs(avg(rule_score)) * 100 + 0.5) / 100 + 0.0) AS avg_risk_score
  FROM scored WHERE action = 'DELETE' GROUP BY employee_id
)
SELECT d.employee_id, ro.full_name, ro.department, delete_count, resources_deleted, confidential_deletes,
       after_hours_deletes, last_delete_event, avg_risk_score
FROM d JOIN ro ON d.employee_id = ro.employee_id
ORDER BY delete_count DESC, confidential_deletes DESC, d.employee_id
