-- Distinct retained accounts per cohort and month offset >= 0 (horizon 2024-12).
WITH cov AS (
    SELECT DISTINCT s.account_id, CAST(m AS DATE) AS activity_month
    FROM subscriptions s,
         generate_series(CAST(date_trunc('month', s.start_date) AS DATE),
                         CAST(date_trunc('month', COALESCE(s.end_date, DATE '2024-12-31')) AS DATE),
                         INTERVAL 1 MONTH) AS g(m)
    WHERE s.is_trial = false AND s.mrr_amount > 0 AND s.start_date IS NOT NULL
), j AS (
    SELECT CAST(date_trunc('month', a.signup_date) AS DATE) AS cohort_month, v.account_id,
           (year(v.activity_month) - year(a.signup_date)) * 12 + month(v.activity_month) - month(a.signup_date) AS month_num
    FROM cov v JOIN accounts a ON a.account_id = v.account_id
)
SELECT cohort_month, CAST(month_num AS INTEGER) AS month_num, CAST(COUNT(DISTINCT account_id) AS BIGINT) AS retained_accounts
FROM j WHERE month_num >= 0 GROUP BY 1, 2
