-- Per stored (hour, weekday) present.
WITH {scored_events}
SELECT hour, day_of_week, count(*) AS event_count, (sign(avg(rule_score)) * floor(abs(avg(rule_score)) * 100 + 0.5) / 100 + 0.0) AS avg_risk_score,
       count_if(rule_score >= 60) AS high_risk_count
FROM scored GROUP BY hour, day_of_week
ORDER BY hour, CASE day_of_week WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2 WHEN 'Wednesday' THEN 3
  WHEN 'Thursday' THEN 4 WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6 WHEN 'Sunday' THEN 7 ELSE 99 END, day_of_week
