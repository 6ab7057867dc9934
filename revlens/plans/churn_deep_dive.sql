-- Per account tier and churn reason over events of known accounts.
WITH g AS (
    SELECT a.plan_tier, c.reason_code, COUNT(*) AS n, COUNT(DISTINCT c.account_id) AS ua,
           SUM(CAST(c.refund_amount_usd * 100 AS HUGEINT)) AS rc, COUNT(c.refund_amount_usd) AS rn,
           COUNT(*) FILTER (WHERE c.preceding_downgrade_flag) AS dn,
           COUNT(*) FILTER (WHERE c.preceding_upgrade_flag) AS up,
           COUNT(*) FILTER (WHERE c.is_reactivation) AS re
    FROM churn_events c JOIN accounts a ON a.account_id = c.account_id
    GROUP BY a.plan_tier, c.reason_code
)
SELECT plan_tier, reason_code, CAST(n AS BIGINT) AS churn_events, CAST(ua AS BIGINT) AS unique_accounts,
       CAST(CAST((2 * rc + rn) // NULLIF(2 * rn, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) AS avg_refund_usd,
       CAST(dn AS BIGINT) AS preceded_by_downgrade, CAST(up AS BIGINT) AS preceded_by_upgrade,
       CAST(re AS BIGINT) AS reactivations,
       CAST(CAST((2 * CAST(re AS HUGEINT) * 1000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) AS reactivation_rate_pct
FROM g
