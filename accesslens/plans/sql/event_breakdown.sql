-- Count and share of events by location, action and sensitivity level.
WITH ev AS (SELECT DISTINCT * FROM access_logs),
n AS (SELECT count(*) AS total FROM ev),
parts AS (
  SELECT 'location' AS dimension, location AS value, count(*) AS events FROM ev GROUP BY location
  UNION ALL SELECT 'action', action, count(*) FROM ev GROUP BY action
  UNION ALL SELECT 'sensitivity_level', sensitivity_level, count(*) FROM ev GROUP BY sensitivity_level
)
SELECT dimension, value, events, events * 100.0 / total AS pct FROM parts, n
ORDER BY dimension, events DESC, value NULLS LAST
