-- After-hours share per stored department.
WITH {scored_events}
SELECT department, count(*) AS total_events, count_if(coalesce(is_after_hours, false)) AS after_hours_events,
       (sign(count_if(coalesce(is_after_hours, false)) * 100.0 / count(*)) * floor(abs(count_if(coalesce(is_after_hours, false)) * 100.0 / count(*)) * 10 + 0.5) / 10 + 0.0)::DOUBLE AS after_hours_pct,
       (sign(avg(rule_score)) * floor(abs(avg(rule_score)) * 100 + 0.5) / 100 + 0.0) AS avg_risk_score
FROM scored GROUP BY department ORDER BY after_hours_pct DESC, department NULLS LAST
