-- Top 20 roster employees by volume moved through downloads, copies and shares.
WITH {scored_events}, ro AS (SELECT DISTINCT * FROM employees),
d AS (
  SELECT employee_id, count(*) AS download_events, (sign(sum(download_size_mb)) * floor(abs(sum(download_size_mb)) * 100 + 0.5) / 100 + 0.0) AS total_mb,
         (sign(max(download_size_mb)) * floor(abs(max(download_size_mb)) * 100 + 0.5) / 100 + 0.0) AS max_single_mb, (sign(avg(download_size_mb)) * floor(abs(avg(download_size_mb)) * 100 + 0.5) / 100 + 0.0) AS avg_mb_per_event,
         count_if(coalesce(sensitivity_level = 'Highly Confidential', false)) AS confidential_downloads
  FROM scored WHERE action IN ('DOWNLOAD', 'COPY', 'SHARE') AND download_size_mb > 0 GROUP BY employee_id
)
SELECT d.employee_id, ro.full_name, ro.department, ro.employment_status, download_events, total_mb,
       max_single_mb, avg_mb_per_event, confidential_downloads
FROM d JOIN ro ON d.employee_id = ro.employee_id
ORDER BY total_mb DESC, d.employee_id LIMIT 20
