-- Share of each signup-month cohort with a paid subscription covering the
-- month 0, 1, 2, 3 and 6 months after signup (horizon 2024-12).
WITH cov AS (
    SELECT DISTINCT s.account_id, CAST(m AS DATE) AS activity_month
    FROM subscriptions s,
         generate_series(CAST(date_trunc('month', s.start_date) AS DATE),
                         CAST(date_trunc('month', COALESCE(s.end_date, DATE '2024-12-31')) AS DATE),
                         INTERVAL 1 MONTH) AS g(m)
    WHERE s.is_trial = false AND s.mrr_amount > 0 AND s.start_date IS NOT NULL
), coh AS (
    SELECT account_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month FROM accounts
), sizes AS (
    SELECT cohort_month, COUNT(DISTINCT account_id) AS cohort_size FROM coh GROUP BY cohort_month
), act AS (
    SELECT c.cohort_month,
           (year(v.activity_month) - year(c.cohort_month)) * 12
             + month(v.activity_month) - month(c.cohort_month) AS month_num,
           COUNT(DISTINCT v.account_id) AS retained
    FROM cov v JOIN coh c ON c.account_id = v.account_id
    GROUP BY 1, 2
), pctd AS (
    SELECT a.cohort_month, a.month_num, z.cohort_size,
           CAST(CAST((2 * CAST(a.retained AS HUGEINT) * 1000 + z.cohort_size) // (2 * z.cohort_size)
                     AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) AS p
    FROM act a JOIN sizes z ON z.cohort_month IS NOT DISTINCT FROM a.cohort_month
    WHERE a.month_num >= 0
)
SELECT cohort_month, CAST(MAX(cohort_size) AS BIGINT) AS cohort_size,
       MAX(CASE WHEN month_num = 0 THEN p END) AS m0_pct,
       MAX(CASE WHEN month_num = 1 THEN p END) AS m1_pct,
       MAX(CASE WHEN month_num = 2 THEN p END) AS m2_pct,
       MAX(CASE WHEN month_num = 3 THEN p END) AS m3_pct,
       MAX(CASE WHEN month_num = 6 THEN p END) AS m6_pct
FROM pctd
GROUP BY cohort_month
