-- Headline figures over events of roster employees.
WITH {scored_events}, ro AS (SELECT DISTINCT * FROM employees),
j AS (SELECT s.* FROM scored s JOIN ro ON s.employee_id = ro.employee_id)
SELECT count(DISTINCT employee_id) AS total_employees, count(*) AS total_access_events,
       count_if(rule_score >= 60) AS high_risk_events,
       (sign(avg(rule_score)) * floor(abs(avg(rule_score)) * 100 + 0.5) / 100 + 0.0) AS avg_risk_score,
       sum(download_size_mb) AS total_data_downloaded_mb,
       count_if(coalesce(access_failed, false)) AS total_failed_attempts,
       count_if(coalesce(is_after_hours, false)) AS after_hours_events
FROM j
