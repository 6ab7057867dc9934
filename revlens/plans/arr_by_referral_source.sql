-- Active ARR, accounts and ARR per account by referral source at 2024-12-31.
WITH per AS (
    SELECT account_id, SUM(mrr_amount) AS mrr
    FROM subscriptions
    WHERE is_trial = false AND mrr_amount > 0 AND start_date <= DATE '2024-12-31'
      AND (end_date IS NULL OR end_date > DATE '2024-12-31')
    GROUP BY account_id
), g AS (
    SELECT a.referral_source, COUNT(*) AS n, SUM(p.mrr) * 12 AS arr
    FROM per p JOIN accounts a ON a.account_id = p.account_id
    GROUP BY a.referral_source
)
SELECT referral_source, CAST(n AS BIGINT) AS accounts, CAST(arr AS DECIMAL(20,2)) AS active_arr,
       CAST(CAST((2 * CAST(arr * 100 AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS arr_per_account
FROM g
