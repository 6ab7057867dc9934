-- Accounts whose latest churn is in (2024-11-30, 2024-12-31] over accounts active at 2024-11-30.
WITH c AS (
    SELECT COUNT(*) FILTER (WHERE d > DATE '2024-11-30' AND d <= DATE '2024-12-31') AS churned
    FROM (SELECT account_id, MAX(churn_date) AS d FROM churn_events WHERE account_id IS NOT NULL GROUP BY account_id)
), a AS (
    SELECT COUNT(DISTINCT account_id) AS n FROM subscriptions
    WHERE is_trial = false AND mrr_amount > 0 AND start_date <= DATE '2024-11-30'
      AND (end_date IS NULL OR end_date > DATE '2024-11-30')
)
SELECT CAST(churned AS BIGINT) AS churned_accounts, CAST(n AS BIGINT) AS active_prior,
       CAST(CAST((2 * CAST(churned AS HUGEINT) * 10000 + n) // NULLIF(2 * n, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2))
           AS monthly_churn_rate_pct
FROM c, a
