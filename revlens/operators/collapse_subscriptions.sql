-- Per active account: highest-ranked tier (ties to the greatest name) and total MRR.
WITH a AS (
    SELECT account_id, plan_tier, mrr_amount,
           CASE plan_tier WHEN 'Enterprise' THEN 3 WHEN 'Pro' THEN 2 ELSE 1 END AS r
    FROM subscriptions
    WHERE is_trial = false AND mrr_amount > 0 AND start_date <= DATE '2024-12-31'
      AND (end_date IS NULL OR end_date > DATE '2024-12-31') AND account_id IS NOT NULL
), t AS (
    SELECT account_id, plan_tier, r,
           SUM(mrr_amount) OVER (PARTITION BY account_id) AS total_mrr,
           ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY r DESC, plan_tier DESC) AS rn
    FROM a
)
SELECT account_id, plan_tier AS top_tier, CAST(r AS INTEGER) AS tier_rank,
       CAST(total_mrr AS DECIMAL(20,2)) AS total_mrr
FROM t WHERE rn = 1
