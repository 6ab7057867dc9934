-- Per account and month: previous and current month-end MRR and movements.
WITH months AS (
    SELECT CAST(m AS DATE) AS month_start
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS g(m)
), paid AS (SELECT * FROM subscriptions WHERE is_trial = false AND mrr_amount > 0 AND account_id IS NOT NULL),
acc AS (SELECT DISTINCT account_id FROM paid),
grid AS (
    SELECT a.account_id, m.month_start, COALESCE(SUM(p.mrr_amount), 0) AS mrr
    FROM acc a CROSS JOIN months m
    LEFT JOIN paid p ON p.account_id = a.account_id
         AND p.start_date <= CAST(m.month_start + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
         AND (p.end_date IS NULL OR p.end_date > CAST(m.month_start + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE))
    GROUP BY a.account_id, m.month_start
), mv AS (
    SELECT account_id, month_start, mrr AS c,
           LAG(mrr, 1, 0) OVER (PARTITION BY account_id ORDER BY month_start) AS p
    FROM grid
)
SELECT account_id, month_start, CAST(p AS DECIMAL(20,2)) AS prev_mrr, CAST(c AS DECIMAL(20,2)) AS mrr,
       CAST(CASE WHEN p = 0 AND c > 0 THEN c ELSE 0 END AS DECIMAL(20,2)) AS new_mrr,
       CAST(CASE WHEN c > p AND p > 0 THEN c - p ELSE 0 END AS DECIMAL(20,2)) AS expansion_mrr,
       CAST(CASE WHEN p > c AND c > 0 THEN p - c ELSE 0 END AS DECIMAL(20,2)) AS contraction_mrr,
       CAST(CASE WHEN c = 0 AND p > 0 THEN p ELSE 0 END AS DECIMAL(20,2)) AS churned_mrr
FROM mv
