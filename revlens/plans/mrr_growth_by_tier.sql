-- Month-end MRR per subscription tier for every month and every paid tier.
WITH months AS (
    SELECT CAST(m AS DATE) AS month_start, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS g(m)
), paid AS (SELECT * FROM subscriptions WHERE is_trial = false AND mrr_amount > 0),
tiers AS (SELECT DISTINCT plan_tier FROM paid)
SELECT m.month_start, t.plan_tier,
       CAST(COALESCE(SUM(p.mrr_amount), 0) AS DECIMAL(20,2)) AS mrr
FROM tiers t CROSS JOIN months m
LEFT JOIN paid p ON p.plan_tier IS NOT DISTINCT FROM t.plan_tier AND p.start_date <= m.month_end
     AND (p.end_date IS NULL OR p.end_date > m.month_end)
GROUP BY m.month_start, t.plan_tier
