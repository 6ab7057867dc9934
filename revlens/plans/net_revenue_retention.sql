-- MRR at 2024-12-31 of accounts active at both dates over all MRR at 2024-11-30.
WITH per AS (
    SELECT account_id,
           SUM(CASE WHEN start_date <= DATE '2024-12-31' AND (end_date IS NULL OR end_date > DATE '2024-12-31') THEN mrr_amount END) AS r,
           SUM(CASE WHEN start_date <= DATE '2024-11-30' AND (end_date IS NULL OR end_date > DATE '2024-11-30') THEN mrr_amount END) AS p
    FROM subscriptions WHERE is_trial = false AND mrr_amount > 0 GROUP BY account_id
), s AS (
    SELECT SUM(p) AS prior_mrr, SUM(CASE WHEN p IS NOT NULL AND account_id IS NOT NULL THEN r END) AS retained FROM per
)
SELECT CAST(prior_mrr AS DECIMAL(20,2)) AS prior_mrr, CAST(retained AS DECIMAL(20,2)) AS retained_mrr,
       CAST(CAST((2 * CAST(retained * 100 AS HUGEINT) * 10000 + CAST(prior_mrr * 100 AS HUGEINT))
                 // NULLIF(2 * CAST(prior_mrr * 100 AS HUGEINT), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2))
           AS net_revenue_retention_pct
FROM s
