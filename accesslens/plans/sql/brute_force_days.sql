-- Account-days with at least three failed accesses, any account.
WITH {scored_events}
SELECT employee_id, CAST(timestamp AS DATE) AS event_date, count(*) AS fail_count,
       min(timestamp) AS window_start, max(timestamp) AS window_end,
       count(DISTINCT ip_address) AS distinct_ips, count(DISTINCT resource_type) AS distinct_resources
FROM scored WHERE access_failed GROUP BY 1, 2 HAVING count(*) >= 3
ORDER BY fail_count DESC, employee_id NULLS LAST, event_date
