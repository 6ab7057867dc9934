-- Key values that are NULL or held by more than one stored row.
SELECT 'accounts' AS table_name, account_id AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM accounts GROUP BY account_id HAVING account_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'subscriptions', subscription_id, COUNT(*) FROM subscriptions
GROUP BY subscription_id HAVING subscription_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'feature_usage', usage_id, COUNT(*) FROM feature_usage
GROUP BY usage_id HAVING usage_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'support_tickets', ticket_id, COUNT(*) FROM support_tickets
GROUP BY ticket_id HAVING ticket_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'churn_events', churn_event_id, COUNT(*) FROM churn_events
GROUP BY churn_event_id HAVING churn_event_id IS NULL OR COUNT(*) > 1
