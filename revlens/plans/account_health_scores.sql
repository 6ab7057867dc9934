-- Health components and weighted score of each distinct active
-- (account, tier, MRR) at 2024-12-31, lookback from 2024-10-02.
-- score·100 = (40·u·n·r + 600·C·r + 15·max(0, 100·r − 10·E)·n + 1500·(n − X)·r) / (n·r)
WITH u AS (
    SELECT s.account_id, SUM(x.usage_count) AS U, SUM(x.error_count) AS E, COUNT(x.error_count) AS r
    FROM (SELECT DISTINCT * FROM feature_usage WHERE usage_date >= DATE '2024-10-02') x
    JOIN subscriptions s ON s.subscription_id = x.subscription_id
    GROUP BY s.account_id
), t AS (
    SELECT account_id, COUNT(*) AS n, SUM(COALESCE(satisfaction_score, 3)) AS C,
           COUNT(*) FILTER (WHERE escalation_flag) AS X
    FROM (SELECT DISTINCT * FROM support_tickets WHERE submitted_at >= TIMESTAMP '2024-10-02 00:00:00')
    GROUP BY account_id
), rws AS (
    SELECT DISTINCT account_id, plan_tier, mrr_amount
    FROM subscriptions
    WHERE is_trial = false AND mrr_amount > 0 AND start_date <= DATE '2024-12-31'
      AND (end_date IS NULL OR end_date > DATE '2024-12-31')
), v AS (
    SELECT w.account_id, w.plan_tier, w.mrr_amount,
           CAST(LEAST(COALESCE(u.U, 0), 100) AS HUGEINT) AS us,
           CAST(CASE WHEN COALESCE(u.r, 0) > 0 THEN u.E ELSE 0 END AS HUGEINT) AS e,
           CAST(CASE WHEN COALESCE(u.r, 0) > 0 THEN u.r ELSE 1 END AS HUGEINT) AS rr,
           CAST(COALESCE(t.n, 1) AS HUGEINT) AS n,
           CAST(COALESCE(t.C, 3) AS HUGEINT) AS c,
           CAST(COALESCE(t.X, 0) AS HUGEINT) AS x
    FROM rws w LEFT JOIN u ON u.account_id = w.account_id LEFT JOIN t ON t.account_id = w.account_id
), z AS (
    SELECT *, GREATEST(100 * rr - 10 * e, 0) AS ep,
           40 * us * n * rr + 600 * c * rr + 15 * GREATEST(100 * rr - 10 * e, 0) * n + 1500 * (n - x) * rr AS num
    FROM v
)
SELECT account_id, plan_tier, mrr_amount,
       CAST(us AS DECIMAL(5,2)) AS usage_score,
       CAST(CAST((2 * 20 * c * 100 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS csat_score,
       CAST(CAST((2 * ep * 100 + rr) // (2 * rr) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS error_score,
       CAST(CAST((2 * 100 * (n - x) * 100 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS escalation_score,
       CAST(CAST((2 * num + n * rr) // (2 * n * rr) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS health_score
FROM z
