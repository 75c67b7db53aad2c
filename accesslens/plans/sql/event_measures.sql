-- Dashboard event measures over all distinct log rows.
WITH {scored_events}
SELECT count(*) AS total_access_events, count_if(rule_score >= 60) AS high_risk_events,
       avg(rule_score) AS avg_risk_score,
       coalesce(count_if(rule_score >= 60) / nullif(count(*), 0), 0.0) AS high_risk_rate,
       count_if(coalesce(is_after_hours, false)) AS after_hours_events,
       coalesce(count_if(coalesce(is_after_hours, false)) / nullif(count(*), 0), 0.0) AS after_hours_rate,
       count_if(coalesce(is_weekend, false)) AS weekend_events,
       count_if(coalesce(access_failed, false)) AS failed_access_attempts,
       count_if(coalesce(location IN ('Foreign_IP', 'Proxy', 'Unknown'), false)) AS suspicious_location_events,
       coalesce(sum(download_size_mb), 0.0) AS total_downloads_mb,
       coalesce(sum(download_size_mb) FILTER (WHERE location IN ('Foreign_IP', 'Proxy')), 0.0) AS high_risk_downloads_mb,
       coalesce(coalesce(sum(download_size_mb) FILTER (WHERE location IN ('Foreign_IP', 'Proxy')), 0.0)
                / nullif(coalesce(sum(download_size_mb), 0.0), 0), 0.0) AS exfiltration_risk_score,
       coalesce(sum(download_size_mb) FILTER (WHERE location IN ('Foreign_IP', 'Proxy', 'Unknown')), 0.0) AS exfiltration_risk_mb
FROM scored
