-- z-scores (population deviation) of the 13 model features, nulls set to 0.
WITH {scored_events},
agg AS (
  SELECT employee_id,
         CAST(count(*) AS DOUBLE) AS total_events,
         count_if(coalesce(is_after_hours, false)) / greatest(count(*), 1) AS after_hours_pct,
         count_if(coalesce(access_failed, false)) / greatest(count(*), 1) AS failed_pct,
         coalesce(sum(download_size_mb), 0.0) AS total_download_mb,
         coalesce(max(download_size_mb), 0.0) AS max_single_download_mb,
         CAST(count_if(coalesce(sensitivity_level = 'Highly Confidential', false)) AS DOUBLE) AS highly_conf_accesses,
         CAST(count_if(coalesce(location = 'Foreign_IP', false)) AS DOUBLE) AS foreign_ip_events,
         CAST(count_if(coalesce(location = 'Proxy', false)) AS DOUBLE) AS proxy_events,
         CAST(count_if(coalesce(action = 'DELETE', false)) AS DOUBLE) AS delete_events,
         CAST(count_if(coalesce(action = 'SHARE', false)) AS DOUBLE) AS share_events,
         count_if(coalesce(sensitivity_level = 'Highly Confidential', false)) / greatest(count(*), 1) AS high_sens_pct,
         coalesce(avg(rule_score), 0.0) AS avg_rule_score,
         CAST(coalesce(max(rule_score), 0) AS DOUBLE) AS max_rule_score
  FROM scored WHERE employee_id IS NOT NULL GROUP BY employee_id
)
SELECT employee_id,
  CASE WHEN stddev_pop(total_events) OVER () = 0 THEN 0.0 ELSE (total_events - avg(total_events) OVER ()) / stddev_pop(total_events) OVER () END AS z_total_events,
  CASE WHEN stddev_pop(after_hours_pct) OVER () = 0 THEN 0.0 ELSE (after_hours_pct - avg(after_hours_pct) OVER ()) / stddev_pop(after_hours_pct) OVER () END AS z_after_hours_pct,
  CASE WHEN stddev_pop(failed_pct) OVER () = 0 THEN 0.0 ELSE (failed_pct - avg(failed_pct) OVER ()) / stddev_pop(failed_pct) OVER () END AS z_failed_pct,
  CASE WHEN stddev_pop(total_download_mb) OVER () = 0 THEN 0.0 ELSE (total_download_mb - avg(total_download_mb) OVER ()) / stddev_pop(total_download_mb) OVER () END AS z_total_download_mb,
  CASE WHEN stddev_pop(max_single_download_mb) OVER () = 0 THEN 0.0 ELSE (max_single_download_mb - avg(max_single_download_mb) OVER ()) / stddev_pop(max_single_download_mb) OVER () END AS z_max_single_download_mb,
  CASE WHEN stddev_pop(highly_conf_accesses) OVER () = 0 THEN 0.0 ELSE (highly_conf_accesses - avg(highly_conf_accesses) OVER ()) / stddev_pop(highly_conf_accesses) OVER () END AS z_highly_conf_accesses,
  CASE WHEN stddev_pop(foreign_ip_events) OVER () = 0 THEN 0.0 ELSE (foreign_ip_events - avg(foreign_ip_events) OVER ()) / stddev_pop(foreign_ip_events) OVER () END AS z_foreign_ip_events,
  CASE WHEN stddev_pop(proxy_events) OVER () = 0 THEN 0.0 ELSE (proxy_events - avg(proxy_events) OVER ()) / stddev_pop(proxy_events) OVER () END AS z_proxy_events,
  CASE WHEN stddev_pop(delete_events) OVER () = 0 THEN 0.0 ELSE (delete_events - avg(delete_events) OVER ()) / stddev_pop(delete_events) OVER () END AS z_delete_events,
  CASE WHEN stddev_pop(share_events) OVER () = 0 THEN 0.0 ELSE (share_events - avg(share_events) OVER ()) / stddev_pop(share_events) OVER () END AS z_share_events,
  CASE WHEN stddev_pop(high_sens_pct) OVER () = 0 THEN 0.0 ELSE (high_sens_pct - avg(high_sens_pct) OVER ()) / stddev_pop(high_sens_pct) OVER () END AS z_high_sens_pct,
  CASE WHEN stddev_pop(avg_rule_score) OVER () = 0 THEN 0.0 ELSE (avg_rule_score - avg(avg_rule_score) OVER ()) / stddev_pop(avg_rule_score) OVER () END AS z_avg_rule_score,
  CASE WHEN stddev_pop(max_rule_score) OVER () = 0 THEN 0.0 ELSE (max_rule_score - avg(max_rule_score) OVER ()) / stddev_pop(max_rule_score) OVER () END AS z_max_rule_score
FROM agg ORDER BY employee_id
