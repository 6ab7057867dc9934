-- Churn events of known accounts with the account's tier and industry.
SELECT c.churn_event_id, c.account_id, a.plan_tier, a.industry, c.reason_code, c.churn_date,
       CAST(date_trunc('month', c.churn_date) AS DATE) AS churn_month,
       CAST(date_trunc('quarter', c.churn_date) AS DATE) AS churn_quarter,
       c.refund_amount_usd, c.preceding_upgrade_flag, c.preceding_downgrade_flag, c.is_reactivation
FROM churn_events c JOIN accounts a ON a.account_id = c.account_id
