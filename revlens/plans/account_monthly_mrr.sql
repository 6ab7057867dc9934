-- Month-end MRR of every ever-paying account for 2023-01..2024-12, zero-filled.
WITH months AS (
    SELECT CAST(m AS DATE) AS month_start
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS g(m)
), paid AS (SELECT * FROM subscriptions WHERE is_trial = false AND mrr_amount > 0 AND account_id IS NOT NULL),
acc AS (SELECT DISTINCT account_id FROM paid)
SELECT a.account_id, m.month_start, CAST(COALESCE(SUM(p.mrr_amount), 0) AS DECIMAL(20,2)) AS mrr
FROM acc a CROSS JOIN months m
LEFT JOIN paid p ON p.account_id = a.account_id
     AND p.start_date <= CAST(m.month_start + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
     AND (p.end_date IS NULL OR p.end_date > CAST(m.month_start + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE))
GROUP BY a.account_id, m.month_start
