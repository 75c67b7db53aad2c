-- Accesses to resource types the roster department should not open.
WITH {scored_events}, ro AS (SELECT DISTINCT * FROM employees),
pol AS (SELECT DISTINCT department, resource_type FROM access_policy)
SELECT s.employee_id, ro.full_name, ro.department AS employee_dept, s.resource_type,
       count(*) AS access_count, (sign(avg(s.rule_score)) * floor(abs(avg(s.rule_score)) * 100 + 0.5) / 100 + 0.0) AS avg_risk_score, sum(s.download_size_mb) AS total_mb
FROM scored s JOIN ro ON s.employee_id = ro.employee_id
WHERE EXISTS (SELECT 1 FROM pol WHERE pol.department = ro.department AND pol.resource_type = s.resource_type)
GROUP BY s.employee_id, ro.full_name, ro.department, s.resource_type
ORDER BY avg_risk_score DESC, s.employee_id, s.resource_type
