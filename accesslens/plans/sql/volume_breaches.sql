-- Accounts above 10,000 MB in total or 500 MB per month on average.
WITH ev AS (SELECT DISTINCT * FROM access_logs),
m AS (SELECT count(DISTINCT strftime(date, '%Y-%m')) AS months FROM ev),
a AS (SELECT employee_id, coalesce(sum(download_size_mb), 0.0) AS moved_mb
      FROM ev WHERE employee_id IS NOT NULL GROUP BY employee_id)
SELECT employee_id, moved_mb, moved_mb / nullif(months, 0) AS avg_monthly_mb,
       moved_mb > 10000 AS over_total, coalesce(moved_mb / nullif(months, 0) > 500, false) AS over_monthly
FROM a, m
WHERE moved_mb > 10000 OR moved_mb / nullif(months, 0) > 500
ORDER BY moved_mb DESC, employee_id
