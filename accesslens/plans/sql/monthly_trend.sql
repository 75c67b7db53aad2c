-- Per yyyy-MM month of the stored date, over all distinct log rows.
WITH {scored_events}
SELECT strftime(date, '%Y-%m') AS month, count(*) AS total_events,
       count_if(rule_score >= 60) AS high_risk_events, avg(rule_score) AS avg_risk_score,
       coalesce(sum(download_size_mb), 0.0) AS total_downloads
FROM scored GROUP BY 1 ORDER BY 1
