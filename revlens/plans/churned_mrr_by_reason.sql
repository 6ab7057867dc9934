-- Per month (2023-01..2024-12) and reason: churn events, churning accounts and
-- their MRR at the previous month end (one amount per account, month and reason).
WITH ev AS (
    SELECT account_id, CAST(date_trunc('month', churn_date) AS DATE) AS month_start, reason_code, COUNT(*) AS n
    FROM churn_events
    WHERE account_id IS NOT NULL AND churn_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
    GROUP BY 1, 2, 3
), pm AS (
    SELECT e.account_id, e.month_start, e.reason_code, e.n,
           (SELECT COALESCE(SUM(s.mrr_amount), 0) FROM subscriptions s
            WHERE s.account_id = e.account_id AND s.is_trial = false AND s.mrr_amount > 0
              AND s.start_date <= CAST(e.month_start - INTERVAL 1 DAY AS DATE)
              AND (s.end_date IS NULL OR s.end_date > CAST(e.month_start - INTERVAL 1 DAY AS DATE))) AS prior
    FROM ev e
)
SELECT month_start, reason_code, CAST(SUM(n) AS BIGINT) AS churn_events,
       CAST(COUNT(*) AS BIGINT) AS churned_accounts, CAST(SUM(prior) AS DECIMAL(20,2)) AS mrr_at_churn
FROM pm GROUP BY 1, 2
