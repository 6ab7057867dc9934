-- Paid subscriptions active at 2024-12-31 (half-open [start, end)).
SELECT subscription_id, account_id, start_date, end_date, plan_tier, mrr_amount
FROM subscriptions
WHERE is_trial = false AND mrr_amount > 0 AND start_date <= DATE '2024-12-31'
  AND (end_date IS NULL OR end_date > DATE '2024-12-31')
