-- Net revenue retention from each previous month end to this month end.
WITH months AS (
    SELECT CAST(m AS DATE) AS month_start,
           CAST(m - INTERVAL 1 DAY AS DATE) AS p_end,
           CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS r_end
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS g(m)
), paid AS (SELECT * FROM subscriptions WHERE is_trial = false AND mrr_amount > 0),
per AS (
    SELECT m.month_start, s.account_id,
           SUM(CASE WHEN s.start_date <= m.p_end AND (s.end_date IS NULL OR s.end_date > m.p_end) THEN s.mrr_amount END) AS p,
           SUM(CASE WHEN s.start_date <= m.r_end AND (s.end_date IS NULL OR s.end_date > m.r_end) THEN s.mrr_amount END) AS r
    FROM months m JOIN paid s ON s.start_date <= m.r_end
    GROUP BY m.month_start, s.account_id
), agg AS (
    SELECT month_start, SUM(p) AS prior_mrr,
           SUM(CASE WHEN p IS NOT NULL AND account_id IS NOT NULL THEN r END) AS retained
    FROM per GROUP BY month_start
)
SELECT m.month_start, CAST(a.prior_mrr AS DECIMAL(20,2)) AS prior_mrr, CAST(a.retained AS DECIMAL(20,2)) AS retained_mrr,
       CAST(CAST((2 * CAST(a.retained * 100 AS HUGEINT) * 10000 + CAST(a.prior_mrr * 100 AS HUGEINT))
                 // NULLIF(2 * CAST(a.prior_mrr * 100 AS HUGEINT), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS nrr_pct
FROM months m LEFT JOIN agg a ON a.month_start = m.month_start
