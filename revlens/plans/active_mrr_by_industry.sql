-- Active MRR and accounts per account industry at 2024-12-31.
SELECT a.industry, CAST(SUM(s.mrr_amount) AS DECIMAL(20,2)) AS active_mrr,
       CAST(COUNT(DISTINCT s.account_id) AS BIGINT) AS accounts
FROM subscriptions s JOIN accounts a ON a.account_id = s.account_id
WHERE s.is_trial = false AND s.mrr_amount > 0 AND s.start_date <= DATE '2024-12-31'
  AND (s.end_date IS NULL OR s.end_date > DATE '2024-12-31')
GROUP BY a.industry
