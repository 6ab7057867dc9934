-- Longest value and values over the declared length for each bounded string column.
WITH cols(table_name, column_name, declared_length, max_length, too_long) AS (
    SELECT 'accounts', 'account_id', 50, MAX(length(account_id)), COUNT(*) FILTER (WHERE length(account_id) > 50) FROM accounts
    UNION ALL SELECT 'accounts', 'account_name', 255, MAX(length(account_name)), COUNT(*) FILTER (WHERE length(account_name) > 255) FROM accounts
    UNION ALL SELECT 'accounts', 'industry', 100, MAX(length(industry)), COUNT(*) FILTER (WHERE length(industry) > 100) FROM accounts
    UNION ALL SELECT 'accounts', 'country', 100, MAX(length(country)), COUNT(*) FILTER (WHERE length(country) > 100) FROM accounts
    UNION ALL SELECT 'accounts', 'referral_source', 100, MAX(length(referral_source)), COUNT(*) FILTER (WHERE length(referral_source) > 100) FROM accounts
    UNION ALL SELECT 'accounts', 'plan_tier', 50, MAX(length(plan_tier)), COUNT(*) FILTER (WHERE length(plan_tier) > 50) FROM accounts
    UNION ALL SELECT 'subscriptions', 'subscription_id', 50, MAX(length(subscription_id)), COUNT(*) FILTER (WHERE length(subscription_id) > 50) FROM subscriptions
    UNION ALL SELECT 'subscriptions', 'account_id', 50, MAX(length(account_id)), COUNT(*) FILTER (WHERE length(account_id) > 50) FROM subscriptions
    UNION ALL SELECT 'subscriptions', 'plan_tier', 50, MAX(length(plan_tier)), COUNT(*) FILTER (WHERE length(plan_tier) > 50) FROM subscriptions
    UNION ALL SELECT 'subscriptions', 'billing_frequency', 50, MAX(length(billing_frequency)), COUNT(*) FILTER (WHERE length(billing_frequency) > 50) FROM subscriptions
    UNION ALL SELECT 'feature_usage', 'usage_id', 50, MAX(length(usage_id)), COUNT(*) FILTER (WHERE length(usage_id) > 50) FROM feature_usage
    UNION ALL SELECT 'feature_usage', 'subscription_id', 50, MAX(length(subscription_id)), COUNT(*) FILTER (WHERE length(subscription_id) > 50) FROM feature_usage
    UNION ALL SELECT 'feature_usage', 'feature_name', 100, MAX(length(feature_name)), COUNT(*) FILTER (WHERE length(feature_name) > 100) FROM feature_usage
    UNION ALL SELECT 'support_tickets', 'ticket_id', 50, MAX(length(ticket_id)), COUNT(*) FILTER (WHERE length(ticket_id) > 50) FROM support_tickets
    UNION ALL SELECT 'support_tickets', 'account_id', 50, MAX(length(account_id)), COUNT(*) FILTER (WHERE length(account_id) > 50) FROM support_tickets
    UNION ALL SELECT 'support_tickets', 'priority', 50, MAX(length(priority)), COUNT(*) FILTER (WHERE length(priority) > 50) FROM support_tickets
    UNION ALL SELECT 'churn_events', 'churn_event_id', 50, MAX(length(churn_event_id)), COUNT(*) FILTER (WHERE length(churn_event_id) > 50) FROM churn_events
    UNION ALL SELECT 'churn_events', 'account_id', 50, MAX(length(account_id)), COUNT(*) FILTER (WHERE length(account_id) > 50) FROM churn_events
    UNION ALL SELECT 'churn_events', 'reason_code', 100, MAX(length(reason_code)), COUNT(*) FILTER (WHERE length(reason_code) > 100) FROM churn_events
)
SELECT table_name, column_name, CAST(declared_length AS INTEGER) AS declared_length,
       CAST(max_length AS INTEGER) AS max_length, CAST(too_long AS BIGINT) AS too_long
FROM cols
