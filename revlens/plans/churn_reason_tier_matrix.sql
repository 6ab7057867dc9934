-- Event counts by reason (rows) and exact account tier (columns).
SELECT c.reason_code,
       CAST(COUNT(*) FILTER (WHERE a.plan_tier = 'Basic') AS BIGINT) AS basic,
       CAST(COUNT(*) FILTER (WHERE a.plan_tier = 'Pro') AS BIGINT) AS pro,
       CAST(COUNT(*) FILTER (WHERE a.plan_tier = 'Enterprise') AS BIGINT) AS enterprise,
       CAST(COUNT(*) FILTER (WHERE a.plan_tier IS NULL OR a.plan_tier NOT IN ('Basic', 'Pro', 'Enterprise')) AS BIGINT) AS other
FROM churn_events c JOIN accounts a ON a.account_id = c.account_id
GROUP BY c.reason_code
