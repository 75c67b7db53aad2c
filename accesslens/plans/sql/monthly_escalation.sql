-- Month-by-month activity from event timestamps.
WITH {scored_events}
SELECT strftime(timestamp, '%Y-%m') AS month, count(*) AS total_events, count_if(rule_score >= 60) AS high_risk_events,
       (sign(avg(rule_score)) * floor(abs(avg(rule_score)) * 100 + 0.5) / 100 + 0.0) AS avg_risk_score, (sign(sum(download_size_mb)) * floor(abs(sum(download_size_mb)) * 100 + 0.5) / 100 + 0.0) AS total_downloads_mb,
       count(DISTINCT employee_id) AS active_employees, count_if(coalesce(access_failed, false)) AS failed_attempts
FROM scored GROUP BY 1 ORDER BY 1
