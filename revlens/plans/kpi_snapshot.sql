-- One-row revenue snapshot at 2024-12-31 with prior date 2024-11-30.
-- A NULL account_id adds its MRR to the totals but is not an account.
-- Ratios are rounded half away from zero with integer arithmetic:
-- round(n / d, k) = (2·n·10^k + d) // (2·d) · 10^-k for n >= 0, d > 0.
WITH per AS (
    SELECT account_id,
           SUM(CASE WHEN start_date <= DATE '2024-12-31'
                     AND (end_date IS NULL OR end_date > DATE '2024-12-31') THEN mrr_amount END) AS mrr_r,
           SUM(CASE WHEN start_date <= DATE '2024-11-30'
                     AND (end_date IS NULL OR end_date > DATE '2024-11-30') THEN mrr_amount END) AS mrr_p
    FROM subscriptions
    WHERE is_trial = false AND mrr_amount > 0
    GROUP BY account_id
), s AS (
    SELECT SUM(mrr_r) AS total_mrr,
           COUNT(mrr_r) FILTER (WHERE account_id IS NOT NULL) AS active_accounts,
           SUM(mrr_p) AS prior_mrr,
           COUNT(mrr_p) FILTER (WHERE account_id IS NOT NULL) AS active_prior,
           SUM(CASE WHEN mrr_p IS NOT NULL AND account_id IS NOT NULL THEN mrr_r END) AS retained_mrr
    FROM per
), c AS (
    SELECT COUNT(*) FILTER (WHERE d > DATE '2024-11-30' AND d <= DATE '2024-12-31') AS churned
    FROM (SELECT account_id, MAX(churn_date) AS d FROM churn_events WHERE account_id IS NOT NULL GROUP BY account_id)
)
SELECT CAST(total_mrr AS DECIMAL(20,2)) AS total_mrr,
       CAST(total_mrr * 12 AS DECIMAL(20,2)) AS total_arr,
       CAST(active_accounts AS BIGINT) AS active_accounts,
       CAST(CAST((2 * CAST(total_mrr * 100 AS HUGEINT) + active_accounts)
                 // NULLIF(2 * active_accounts, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS arpu,
       CAST(CAST((2 * CAST(churned AS HUGEINT) * 10000 + active_prior)
                 // NULLIF(2 * active_prior, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS monthly_churn_rate_pct,
       CAST(CAST((2 * CAST(retained_mrr * 100 AS HUGEINT) * 10000 + CAST(prior_mrr * 100 AS HUGEINT))
                 // NULLIF(2 * CAST(prior_mrr * 100 AS HUGEINT), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2))
           AS net_revenue_retention_pct
FROM s, c
