-- Child rows whose non-NULL foreign key matches no parent row.
SELECT DISTINCT 'subscriptions.account_id' AS relationship, c.subscription_id AS child_key, c.account_id AS missing_value
FROM subscriptions c WHERE c.account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = c.account_id)
UNION ALL
SELECT DISTINCT 'support_tickets.account_id', c.ticket_id, c.account_id
FROM support_tickets c WHERE c.account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = c.account_id)
UNION ALL
SELECT DISTINCT 'churn_events.account_id', c.churn_event_id, c.account_id
FROM churn_events c WHERE c.account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = c.account_id)
UNION ALL
SELECT DISTINCT 'feature_usage.subscription_id', c.usage_id, c.subscription_id
FROM feature_usage c WHERE c.subscription_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM subscriptions p WHERE p.subscription_id = c.subscription_id)
