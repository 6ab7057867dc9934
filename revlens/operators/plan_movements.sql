-- Paid subscriptions flagged as upgrade or downgrade, with account industry.
SELECT s.subscription_id, s.account_id, s.plan_tier, a.industry,
       CAST(date_trunc('month', s.start_date) AS DATE) AS movement_month,
       s.mrr_amount, s.upgrade_flag, s.downgrade_flag
FROM subscriptions s JOIN accounts a ON a.account_id = s.account_id
WHERE s.is_trial = false AND s.mrr_amount > 0 AND (s.upgrade_flag OR s.downgrade_flag)
