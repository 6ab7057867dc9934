-- Customers, MRR, ARPU and ARR of subscriptions active at 2024-12-31 by
-- account industry and subscription tier.
WITH g AS (
    SELECT a.industry, s.plan_tier,
           COUNT(DISTINCT s.account_id) AS customers,
           SUM(s.mrr_amount) AS segment_mrr
    FROM subscriptions s JOIN accounts a ON a.account_id = s.account_id
    WHERE s.is_trial = false AND s.mrr_amount > 0 AND s.start_date <= DATE '2024-12-31'
      AND (s.end_date IS NULL OR s.end_date > DATE '2024-12-31')
    GROUP BY a.industry, s.plan_tier
)
SELECT industry, plan_tier, CAST(customers AS BIGINT) AS customers,
       CAST(segment_mrr AS DECIMAL(20,2)) AS segment_mrr,
       CAST(CAST((2 * CAST(segment_mrr * 100 AS HUGEINT) + customers) // (2 * customers)
                 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS arpu,
       CAST(segment_mrr * 12 AS DECIMAL(20,2)) AS segment_arr
FROM g
