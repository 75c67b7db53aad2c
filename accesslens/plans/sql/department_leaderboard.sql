-- Stored departments ranked by mean rule score.
WITH {scored_events}
SELECT department, count(DISTINCT employee_id) AS employees, count(*) AS total_events,
       (sign(avg(rule_score)) * floor(abs(avg(rule_score)) * 100 + 0.5) / 100 + 0.0) AS avg_risk_score, count_if(rule_score >= 60) AS high_risk_events,
       (sign(sum(download_size_mb)) * floor(abs(sum(download_size_mb)) * 100 + 0.5) / 100 + 0.0) AS total_downloads_mb,
       count_if(coalesce(is_after_hours, false)) AS after_hours_events,
       count_if(coalesce(location IN ('Foreign_IP', 'Proxy'), false)) AS suspicious_location_events
FROM scored GROUP BY department ORDER BY avg_risk_score DESC NULLS LAST, department NULLS LAST
