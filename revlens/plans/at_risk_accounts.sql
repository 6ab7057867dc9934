-- Risk-register rows (2024-12-31) that are not Healthy.
SELECT * FROM (
WITH act AS (
    SELECT account_id, plan_tier, mrr_amount,
           CASE plan_tier WHEN 'Enterprise' THEN 3 WHEN 'Pro' THEN 2 ELSE 1 END AS tr
    FROM subscriptions
    WHERE is_trial = false AND mrr_amount > 0 AND start_date <= DATE '2024-12-31'
      AND (end_date IS NULL OR end_date > DATE '2024-12-31')
), top AS (
    SELECT account_id, plan_tier AS top_tier, tr,
           SUM(mrr_amount) OVER (PARTITION BY account_id) AS total_mrr,
           ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY tr DESC, plan_tier DESC) AS rn
    FROM act
), u AS (
    SELECT s.account_id, SUM(x.usage_count) AS U, SUM(x.error_count) AS E, COUNT(x.error_count) AS r
    FROM (SELECT DISTINCT * FROM feature_usage WHERE usage_date >= DATE '2024-10-02') x
    JOIN subscriptions s ON s.subscription_id = x.subscription_id
    GROUP BY s.account_id
), t AS (
    SELECT account_id, COUNT(*) AS n, SUM(COALESCE(satisfaction_score, 3)) AS C,
           COUNT(*) FILTER (WHERE escalation_flag) AS X
    FROM (SELECT DISTINCT * FROM support_tickets WHERE submitted_at >= TIMESTAMP '2024-10-02 00:00:00')
    GROUP BY account_id
), lc AS (
    SELECT account_id, reason_code,
           ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY churn_date DESC, churn_event_id DESC) AS rn
    FROM churn_events WHERE churn_date IS NOT NULL
), v AS (
    SELECT p.account_id, a.account_name, p.top_tier, p.total_mrr,
           CAST(LEAST(COALESCE(u.U, 0), 100) AS HUGEINT) AS us,
           CAST(CASE WHEN COALESCE(u.r, 0) > 0 THEN u.E ELSE 0 END AS HUGEINT) AS e,
           CAST(CASE WHEN COALESCE(u.r, 0) > 0 THEN u.r ELSE 1 END AS HUGEINT) AS rr,
           CAST(COALESCE(t.n, 1) AS HUGEINT) AS n,
           CAST(COALESCE(t.C, 3) AS HUGEINT) AS c,
           CAST(COALESCE(t.X, 0) AS HUGEINT) AS x
    FROM top p
    JOIN accounts a ON a.account_id = p.account_id
    LEFT JOIN u ON u.account_id = p.account_id
    LEFT JOIN t ON t.account_id = p.account_id
    WHERE p.rn = 1
), z AS (
    SELECT *,
           CAST(CAST((2 * (40 * us * n * rr + 600 * c * rr + 15 * GREATEST(100 * rr - 10 * e, 0) * n
                           + 1500 * (n - x) * rr) + n * rr) // (2 * n * rr)
                     AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS health_score,
           CASE top_tier WHEN 'Enterprise' THEN 1 WHEN 'Pro' THEN 3 ELSE 5 END AS k
    FROM v
)
SELECT z.account_id, z.account_name, z.top_tier AS plan_tier, z.health_score,
       CASE WHEN z.health_score < 40 THEN 'High Risk'
            WHEN z.health_score <= 70 THEN 'Medium Risk' ELSE 'Healthy' END AS risk_category,
       CAST(z.total_mrr AS DECIMAL(20,2)) AS revenue_at_stake_usd,
       CAST(CAST((2 * CAST(z.total_mrr * 100 AS HUGEINT) * 80 + z.k) // (2 * z.k) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(24,2)) AS estimated_ltv_usd,
       lc.reason_code AS last_churn_reason
FROM z LEFT JOIN lc ON lc.account_id = z.account_id AND lc.rn = 1
) WHERE risk_category <> 'Healthy'
