-- The latest 30 stored dates with events.
WITH {scored_events}
SELECT date, count(DISTINCT employee_id) AS active_users, count(*) AS total_events,
       count_if(rule_score >= 60) AS high_risk_events,
       (sign(avg(rule_score)) * floor(abs(avg(rule_score)) * 100 + 0.5) / 100 + 0.0) AS avg_risk_score,
       (sign(sum(download_size_mb)) * floor(abs(sum(download_size_mb)) * 100 + 0.5) / 100 + 0.0) AS total_mb_downloaded
FROM scored GROUP BY date ORDER BY date DESC LIMIT 30
