-- Per non-null stored department.
WITH {scored_events}
SELECT department, count(*) AS total_events, avg(rule_score) AS avg_risk_score,
       count_if(rule_score >= 60) AS high_risk_events,
       coalesce(sum(download_size_mb), 0.0) AS total_downloads
FROM scored WHERE department IS NOT NULL GROUP BY department ORDER BY department
