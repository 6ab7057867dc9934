-- Upgrade and downgrade counts and whole-subscription MRR of paid, flagged
-- subscriptions by tier, account industry and start month.
SELECT s.plan_tier, a.industry, CAST(date_trunc('month', s.start_date) AS DATE) AS movement_month,
       CAST(COUNT(*) FILTER (WHERE s.upgrade_flag) AS BIGINT) AS upgrades,
       CAST(COUNT(*) FILTER (WHERE s.downgrade_flag) AS BIGINT) AS downgrades,
       CAST(COUNT(*) FILTER (WHERE s.upgrade_flag) - COUNT(*) FILTER (WHERE s.downgrade_flag) AS BIGINT) AS net_expansion,
       CAST(COALESCE(SUM(CASE WHEN s.upgrade_flag THEN s.mrr_amount END), 0) AS DECIMAL(20,2)) AS upgrade_mrr,
       CAST(COALESCE(SUM(CASE WHEN s.downgrade_flag THEN s.mrr_amount END), 0) AS DECIMAL(20,2)) AS downgrade_mrr
FROM subscriptions s JOIN accounts a ON a.account_id = s.account_id
WHERE s.is_trial = false AND s.mrr_amount > 0 AND (s.upgrade_flag OR s.downgrade_flag)
GROUP BY 1, 2, 3
