-- Per table: rows read, rows breaking any declared rule (required column NULL,
-- NULL or repeated key, orphan foreign key, string over its length), loaded.
WITH acc_dup AS (SELECT account_id FROM accounts GROUP BY account_id HAVING COUNT(*) > 1),
sub_dup AS (SELECT subscription_id FROM subscriptions GROUP BY subscription_id HAVING COUNT(*) > 1),
use_dup AS (SELECT usage_id FROM feature_usage GROUP BY usage_id HAVING COUNT(*) > 1),
tic_dup AS (SELECT ticket_id FROM support_tickets GROUP BY ticket_id HAVING COUNT(*) > 1),
chu_dup AS (SELECT churn_event_id FROM churn_events GROUP BY churn_event_id HAVING COUNT(*) > 1),
acc_keys AS (SELECT DISTINCT account_id FROM accounts WHERE account_id IS NOT NULL),
sub_keys AS (SELECT DISTINCT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL),
a AS (
    SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE
        account_id IS NULL OR account_name IS NULL OR industry IS NULL OR country IS NULL OR signup_date IS NULL
        OR referral_source IS NULL OR plan_tier IS NULL OR seats IS NULL OR is_trial IS NULL OR churn_flag IS NULL
        OR account_id IN (SELECT account_id FROM acc_dup)
        OR length(account_id) > 50 OR length(account_name) > 255 OR length(industry) > 100
        OR length(country) > 100 OR length(referral_source) > 100 OR length(plan_tier) > 50) AS bad
    FROM accounts
), s AS (
    SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE
        subscription_id IS NULL OR account_id IS NULL OR start_date IS NULL OR plan_tier IS NULL OR seats IS NULL
        OR mrr_amount IS NULL OR arr_amount IS NULL OR is_trial IS NULL OR upgrade_flag IS NULL
        OR downgrade_flag IS NULL OR churn_flag IS NULL OR billing_frequency IS NULL OR auto_renew_flag IS NULL
        OR subscription_id IN (SELECT subscription_id FROM sub_dup)
        OR (account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM acc_keys))
        OR length(subscription_id) > 50 OR length(account_id) > 50 OR length(plan_tier) > 50
        OR length(billing_frequency) > 50) AS bad
    FROM subscriptions
), u AS (
    SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE
        usage_id IS NULL OR subscription_id IS NULL OR usage_date IS NULL OR feature_name IS NULL
        OR usage_count IS NULL OR usage_duration_secs IS NULL OR error_count IS NULL OR is_beta_feature IS NULL
        OR usage_id IN (SELECT usage_id FROM use_dup)
        OR (subscription_id IS NOT NULL AND subscription_id NOT IN (SELECT subscription_id FROM sub_keys))
        OR length(usage_id) > 50 OR length(subscription_id) > 50 OR length(feature_name) > 100) AS bad
    FROM feature_usage
), t AS (
    SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE
        ticket_id IS NULL OR account_id IS NULL OR submitted_at IS NULL OR priority IS NULL OR escalation_flag IS NULL
        OR ticket_id IN (SELECT ticket_id FROM tic_dup)
        OR (account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM acc_keys))
        OR length(ticket_id) > 50 OR length(account_id) > 50 OR length(priority) > 50) AS bad
    FROM support_tickets
), c AS (
    SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE
        churn_event_id IS NULL OR account_id IS NULL OR churn_date IS NULL OR reason_code IS NULL
        OR refund_amount_usd IS NULL OR preceding_upgrade_flag IS NULL OR preceding_downgrade_flag IS NULL
        OR is_reactivation IS NULL
        OR churn_event_id IN (SELECT churn_event_id FROM chu_dup)
        OR (account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM acc_keys))
        OR length(churn_event_id) > 50 OR length(account_id) > 50 OR length(reason_code) > 100) AS bad
    FROM churn_events
)
SELECT 'accounts' AS table_name, CAST(n AS BIGINT) AS rows_read, CAST(bad AS BIGINT) AS bad_rows, bad = 0 AS loaded FROM a
UNION ALL SELECT 'subscriptions', n, bad, bad = 0 FROM s
UNION ALL SELECT 'feature_usage', n, bad, bad = 0 FROM u
UNION ALL SELECT 'support_tickets', n, bad, bad = 0 FROM t
UNION ALL SELECT 'churn_events', n, bad, bad = 0 FROM c
