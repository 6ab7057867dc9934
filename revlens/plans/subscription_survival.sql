-- Tests every subscription against every period, straight from the dates.
WITH paid AS (
  SELECT CASE WHEN plan_tier IN ('Enterprise', 'Pro') THEN plan_tier ELSE 'Other' END AS tier, start_date, end_date
  FROM subscriptions WHERE NOT is_trial AND mrr_amount > 0 AND start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)
), periods AS (
  SELECT tier, k::INT AS period, COUNT(*) AS at_risk,
         COUNT(*) FILTER (WHERE end_date <= start_date + (30 * k + 29)::INT) AS ended
  FROM paid, range(0, 2000) AS r(k)
  WHERE start_date + (30 * k + 29)::INT <= DATE '2024-12-31' AND (end_date IS NULL OR end_date >= start_date + (30 * k)::INT)
  GROUP BY ALL
)
SELECT p.tier, p.period, p.at_risk, p.ended,
       (((200 * 100 * p.ended + p.at_risk) // (2 * p.at_risk))::DECIMAL(10,0) * 0.01::DECIMAL(3,2))::DECIMAL(20,2) AS churn_pct,
       list_reduce((SELECT list(1 - q.ended::DOUBLE / q.at_risk ORDER BY q.period) FROM periods q WHERE q.tier = p.tier AND q.period <= p.period),
                   lambda a, b: a * b) AS survival,
       CASE p.tier WHEN 'Enterprise' THEN 1 WHEN 'Pro' THEN 3 ELSE 5 END::DECIMAL(5,2) AS assumed_churn_pct
FROM periods p
