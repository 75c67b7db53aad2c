-- Rows each output table of the scoring run receives.
WITH ev AS (SELECT DISTINCT * FROM access_logs)
SELECT 'employee_risk_scores' AS table_name, count(DISTINCT employee_id) AS row_count FROM employees
UNION ALL SELECT 'access_logs_enriched', count(*) FROM ev
UNION ALL SELECT 'monthly_trend', count(DISTINCT strftime(date, '%Y-%m')) FROM ev
UNION ALL SELECT 'department_summary', count(DISTINCT department) FROM ev
ORDER BY table_name
