-- One behaviour profile per non-null employee_id.
WITH {scored_events},
agg AS (
  SELECT employee_id,
         count(*) AS total_events,
         count_if(coalesce(is_after_hours, false)) AS after_hours_events,
         count_if(coalesce(is_weekend, false)) AS weekend_events,
         count_if(coalesce(access_failed, false)) AS failed_attempts,
         coalesce(sum(download_size_mb), 0.0) AS total_download_mb,
         max(download_size_mb) AS max_single_download_mb,
         count_if(coalesce(sensitivity_level = 'Highly Confidential', false)) AS highly_conf_accesses,
         count_if(coalesce(location = 'Foreign_IP', false)) AS foreign_ip_events,
         count_if(coalesce(location = 'Proxy', false)) AS proxy_events,
         count_if(coalesce(action = 'DELETE', false)) AS delete_events,
         count_if(coalesce(action = 'SHARE', false)) AS share_events,
         count(DISTINCT resource_type) AS unique_resources,
         avg(rule_score) AS avg_rule_score,
         max(rule_score) AS max_rule_score,
         CAST(sum(rule_score) AS BIGINT) AS sum_rule_score
  FROM scored WHERE employee_id IS NOT NULL GROUP BY employee_id
)
SELECT *, after_hours_events / greatest(total_events, 1) AS after_hours_pct,
       failed_attempts / greatest(total_events, 1) AS failed_pct,
       highly_conf_accesses / greatest(total_events, 1) AS high_sens_pct
FROM agg ORDER BY employee_id
