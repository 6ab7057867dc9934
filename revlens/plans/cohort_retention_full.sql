-- Retention of every cohort at every month offset >= 0, long form.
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
), act AS (
    SELECT cohort_month, month_num, COUNT(DISTINCT account_id) AS r FROM j WHERE month_num >= 0 GROUP BY 1, 2
), sz AS (
    SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, COUNT(DISTINCT account_id) AS n
    FROM accounts GROUP BY 1
)
SELECT a.cohort_month, CAST(a.month_num AS INTEGER) AS month_num, CAST(z.n AS BIGINT) AS cohort_size,
       CAST(a.r AS BIGINT) AS retained_accounts,
       CAST(CAST((2 * CAST(a.r AS HUGEINT) * 1000 + z.n) // (2 * z.n) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) AS retention_pct
FROM act a JOIN sz z ON z.cohort_month = a.cohort_month
