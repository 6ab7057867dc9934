-- Month-end MRR, ARR, active accounts, ARPU (6 places) and churned accounts per month.
WITH months AS (
    SELECT CAST(m AS DATE) AS month_start,
           CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS g(m)
), act AS (
    SELECT m.month_start, SUM(s.mrr_amount) AS mrr,
           COUNT(DISTINCT s.account_id) AS n
    FROM months m JOIN subscriptions s
      ON s.is_trial = false AND s.mrr_amount > 0 AND s.start_date <= m.month_end
     AND (s.end_date IS NULL OR s.end_date > m.month_end)
    GROUP BY m.month_start
), ch AS (
    SELECT CAST(date_trunc('month', churn_date) AS DATE) AS month_start, COUNT(DISTINCT account_id) AS c
    FROM churn_events WHERE churn_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
    GROUP BY 1
)
SELECT m.month_start, CAST(COALESCE(a.mrr, 0) AS DECIMAL(20,2)) AS mrr,
       CAST(COALESCE(a.mrr, 0) * 12 AS DECIMAL(20,2)) AS arr,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS active_accounts,
       CAST(CAST((2 * CAST(a.mrr * 100 AS HUGEINT) * 10000 + a.n) // NULLIF(2 * a.n, 0) AS DECIMAL(38,0)) * 0.000001
            AS DECIMAL(26,6)) AS arpu,
       CAST(COALESCE(c.c, 0) AS BIGINT) AS churned_accounts
FROM months m LEFT JOIN act a ON a.month_start = m.month_start LEFT JOIN ch c ON c.month_start = m.month_start
