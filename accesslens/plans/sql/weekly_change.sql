-- Weekly rounded mean score and its change from the previous week present.
WITH {scored_events},
w AS (
  SELECT strftime(timestamp, '%Y') || '-W' || strftime(timestamp, '%W') AS week,
         (sign(avg(rule_score)) * floor(abs(avg(rule_score)) * 100 + 0.5) / 100 + 0.0) AS avg_risk_score, count(*) AS total_events,
         count_if(rule_score >= 60) AS high_risk_events
  FROM scored GROUP BY 1
),
l AS (SELECT *, lag(avg_risk_score) OVER (ORDER BY week) AS prev FROM w)
SELECT week, avg_risk_score, total_events, high_risk_events,
       (sign((avg_risk_score - prev)) * floor(abs((avg_risk_score - prev)) * 100 + 0.5) / 100 + 0.0) AS risk_change_wow,
       (sign(((avg_risk_score - prev) / nullif(prev, 0) * 100)) * floor(abs(((avg_risk_score - prev) / nullif(prev, 0) * 100)) * 10 + 0.5) / 10 + 0.0) AS risk_pct_change
FROM l ORDER BY week
