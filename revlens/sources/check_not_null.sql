-- NULL count of each of the 44 required columns.
SELECT 'accounts' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count FROM (
    UNPIVOT (SELECT COUNT(*) FILTER (WHERE account_id IS NULL) AS account_id,
                    COUNT(*) FILTER (WHERE account_name IS NULL) AS account_name,
                    COUNT(*) FILTER (WHERE industry IS NULL) AS industry,
                    COUNT(*) FILTER (WHERE country IS NULL) AS country,
                    COUNT(*) FILTER (WHERE signup_date IS NULL) AS signup_date,
                    COUNT(*) FILTER (WHERE referral_source IS NULL) AS referral_source,
                    COUNT(*) FILTER (WHERE plan_tier IS NULL) AS plan_tier,
                    COUNT(*) FILTER (WHERE seats IS NULL) AS seats,
                    COUNT(*) FILTER (WHERE is_trial IS NULL) AS is_trial,
                    COUNT(*) FILTER (WHERE churn_flag IS NULL) AS churn_flag
             FROM accounts)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
UNION ALL
SELECT 'subscriptions', column_name, CAST(null_count AS BIGINT) FROM (
    UNPIVOT (SELECT COUNT(*) FILTER (WHERE subscription_id IS NULL) AS subscription_id,
                    COUNT(*) FILTER (WHERE account_id IS NULL) AS account_id,
                    COUNT(*) FILTER (WHERE start_date IS NULL) AS start_date,
                    COUNT(*) FILTER (WHERE plan_tier IS NULL) AS plan_tier,
                    COUNT(*) FILTER (WHERE seats IS NULL) AS seats,
                    COUNT(*) FILTER (WHERE mrr_amount IS NULL) AS mrr_amount,
                    COUNT(*) FILTER (WHERE arr_amount IS NULL) AS arr_amount,
                    COUNT(*) FILTER (WHERE is_trial IS NULL) AS is_trial,
                    COUNT(*) FILTER (WHERE upgrade_flag IS NULL) AS upgrade_flag,
                    COUNT(*) FILTER (WHERE downgrade_flag IS NULL) AS downgrade_flag,
                    COUNT(*) FILTER (WHERE churn_flag IS NULL) AS churn_flag,
                    COUNT(*) FILTER (WHERE billing_frequency IS NULL) AS billing_frequency,
                    COUNT(*) FILTER (WHERE auto_renew_flag IS NULL) AS auto_renew_flag
             FROM subscriptions)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'feature_usage', column_name, CAST(null_count AS BIGINT) FROM (
    UNPIVOT (SELECT COUNT(*) FILTER (WHERE usage_id IS NULL) AS usage_id,
                    COUNT(*) FILTER (WHERE subscription_id IS NULL) AS subscription_id,
                    COUNT(*) FILTER (WHERE usage_date IS NULL) AS usage_date,
                    COUNT(*) FILTER (WHERE feature_name IS NULL) AS feature_name,
                    COUNT(*) FILTER (WHERE usage_count IS NULL) AS usage_count,
                    COUNT(*) FILTER (WHERE usage_duration_secs IS NULL) AS usage_duration_secs,
                    COUNT(*) FILTER (WHERE error_count IS NULL) AS error_count,
                    COUNT(*) FILTER (WHERE is_beta_feature IS NULL) AS is_beta_feature
             FROM feature_usage)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'support_tickets', column_name, CAST(null_count AS BIGINT) FROM (
    UNPIVOT (SELECT COUNT(*) FILTER (WHERE ticket_id IS NULL) AS ticket_id,
                    COUNT(*) FILTER (WHERE account_id IS NULL) AS account_id,
                    COUNT(*) FILTER (WHERE submitted_at IS NULL) AS submitted_at,
                    COUNT(*) FILTER (WHERE priority IS NULL) AS priority,
                    COUNT(*) FILTER (WHERE escalation_flag IS NULL) AS escalation_flag
             FROM support_tickets)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'churn_events', column_name, CAST(null_count AS BIGINT) FROM (
    UNPIVOT (SELECT COUNT(*) FILTER (WHERE churn_event_id IS NULL) AS churn_event_id,
                    COUNT(*) FILTER (WHERE account_id IS NULL) AS account_id,
                    COUNT(*) FILTER (WHERE churn_date IS NULL) AS churn_date,
                    COUNT(*) FILTER (WHERE reason_code IS NULL) AS reason_code,
                    COUNT(*) FILTER (WHERE refund_amount_usd IS NULL) AS refund_amount_usd,
                    COUNT(*) FILTER (WHERE preceding_upgrade_flag IS NULL) AS preceding_upgrade_flag,
                    COUNT(*) FILTER (WHERE preceding_downgrade_flag IS NULL) AS preceding_downgrade_flag,
                    COUNT(*) FILTER (WHERE is_reactivation IS NULL) AS is_reactivation
             FROM churn_events)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
