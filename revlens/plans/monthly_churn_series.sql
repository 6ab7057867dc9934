-- Monthly churn rate: accounts whose latest churn falls in the month over
-- accounts active at the previous month end, 2023-01..2024-12.
WITH months AS (
    SELECT CAST(m AS DATE) AS month_start,
           CAST(m - INTERVAL 1 DAY AS DATE) AS prior_end,
           CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS g(m)
), last AS (
    SELECT account_id, MAX(churn_date) AS d FROM churn_events WHERE account_id IS NOT NULL GROUP BY account_id
), c AS (
    SELECT m.month_start, COUNT(l.account_id) AS churned
    FROM months m LEFT JOIN last l ON l.d > m.prior_end AND l.d <= m.month_end
    GROUP BY m.month_start
), a AS (
    SELECT m.month_start, COUNT(DISTINCT s.account_id) AS n
    FROM months m LEFT JOIN subscriptions s
      ON s.is_trial = false AND s.mrr_amount > 0 AND s.start_date <= m.prior_end
     AND (s.end_date IS NULL OR s.end_date > m.prior_end)
    GROUP BY m.month_start
)
SELECT c.month_start, CAST(c.churned AS BIGINT) AS churned_accounts, CAST(a.n AS BIGINT) AS active_prior,
       CAST(CAST((2 * CAST(c.churned AS HUGEINT) * 10000 + a.n) // NULLIF(2 * a.n, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2))
           AS churn_rate_pct
FROM c JOIN a ON a.month_start = c.month_start
