-- Monthly usage per feature over distinct usage rows matched to a subscription.
SELECT CAST(date_trunc('month', u.usage_date) AS DATE) AS month_start, u.feature_name,
       CAST(COUNT(*) AS BIGINT) AS records, CAST(SUM(u.usage_count) AS BIGINT) AS total_usage,
       CAST(SUM(u.usage_duration_secs) AS BIGINT) AS total_duration_secs,
       CAST(SUM(u.error_count) AS BIGINT) AS total_errors,
       CAST(COUNT(DISTINCT s.account_id) AS BIGINT) AS accounts
FROM (SELECT DISTINCT * FROM feature_usage) u JOIN subscriptions s ON s.subscription_id = u.subscription_id
GROUP BY 1, 2
