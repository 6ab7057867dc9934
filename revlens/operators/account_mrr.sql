-- Active MRR and active-subscription count per account at 2024-12-31.
SELECT account_id, CAST(SUM(mrr_amount) AS DECIMAL(20,2)) AS mrr_amount,
       CAST(COUNT(*) AS BIGINT) AS active_subscriptions
FROM subscriptions
WHERE is_trial = false AND mrr_amount > 0 AND start_date <= DATE '2024-12-31'
  AND (end_date IS NULL OR end_date > DATE '2024-12-31') AND account_id IS NOT NULL
GROUP BY account_id
