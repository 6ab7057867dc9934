-- Each subscription tier's active MRR and share of all active MRR at 2024-12-31.
WITH g AS (
    SELECT plan_tier, SUM(mrr_amount) AS m
    FROM subscriptions
    WHERE is_trial = false AND mrr_amount > 0 AND start_date <= DATE '2024-12-31'
      AND (end_date IS NULL OR end_date > DATE '2024-12-31')
    GROUP BY plan_tier
), t AS (SELECT SUM(m) AS total FROM g)
SELECT plan_tier, CAST(m AS DECIMAL(20,2)) AS active_mrr,
       CAST(CAST((2 * CAST(m * 100 AS HUGEINT) * 1000 + CAST(total * 100 AS HUGEINT))
                 // (2 * CAST(total * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) AS share_pct
FROM g, t
