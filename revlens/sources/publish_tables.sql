-- Row count of each published table: its distinct stored rows.
SELECT 'accounts' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM (SELECT DISTINCT * FROM accounts)
UNION ALL SELECT 'subscriptions', COUNT(*) FROM (SELECT DISTINCT * FROM subscriptions)
UNION ALL SELECT 'feature_usage', COUNT(*) FROM (SELECT DISTINCT * FROM feature_usage)
UNION ALL SELECT 'support_tickets', COUNT(*) FROM (SELECT DISTINCT * FROM support_tickets)
UNION ALL SELECT 'churn_events', COUNT(*) FROM (SELECT DISTINCT * FROM churn_events)
