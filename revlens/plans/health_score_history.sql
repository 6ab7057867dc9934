-- Monthly health score (2023-01..2024-12) of accounts present in accounts
-- with MRR at the month end E: usage dated in [E-90, E], tickets submitted
-- on those days, plus whether the account churned in (E, E+90]:
-- NULL if it didn't so far and churn isn't known to the end of those days.
WITH months AS (
    SELECT CAST(m AS DATE) AS month_start, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS me
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS g(m)
), act AS (
    SELECT mo.month_start, mo.me, s.account_id, SUM(s.mrr_amount) AS mrr
    FROM months mo JOIN subscriptions s
      ON s.is_trial = false AND s.mrr_amount > 0 AND s.start_date <= mo.me
     AND (s.end_date IS NULL OR s.end_date > mo.me)
    WHERE s.account_id IN (SELECT account_id FROM accounts)
    GROUP BY 1, 2, 3
), u AS (
    SELECT mo.me, s.account_id, SUM(x.usage_count) AS U, SUM(x.error_count) AS err, COUNT(x.error_count) AS r
    FROM months mo
    JOIN (SELECT DISTINCT * FROM feature_usage) x
      ON x.usage_date >= CAST(mo.me - INTERVAL 90 DAY AS DATE) AND x.usage_date <= mo.me
    JOIN subscriptions s ON s.subscription_id = x.subscription_id
    GROUP BY 1, 2
), t AS (
    SELECT mo.me, k.account_id, COUNT(*) AS n, SUM(COALESCE(k.satisfaction_score, 3)) AS C,
           COUNT(*) FILTER (WHERE k.escalation_flag) AS X
    FROM months mo
    JOIN (SELECT DISTINCT * FROM support_tickets) k
      ON CAST(k.submitted_at AS DATE) >= CAST(mo.me - INTERVAL 90 DAY AS DATE) AND CAST(k.submitted_at AS DATE) <= mo.me
    GROUP BY 1, 2
), ch AS (
    SELECT DISTINCT mo.me, c.account_id
    FROM months mo JOIN churn_events c
      ON c.churn_date > mo.me AND c.churn_date <= CAST(mo.me + INTERVAL 90 DAY AS DATE)
), v AS (
    SELECT a.month_start, a.account_id, a.mrr, CASE WHEN ch.account_id IS NOT NULL THEN true
                WHEN CAST(a.me + INTERVAL 90 DAY AS DATE) <= (SELECT MAX(churn_date) FROM churn_events) THEN false
           END AS churned,
           CAST(LEAST(COALESCE(u.U, 0), 100) AS HUGEINT) AS us,
           CAST(CASE WHEN COALESCE(u.r, 0) > 0 THEN u.err ELSE 0 END AS HUGEINT) AS e,
           CAST(CASE WHEN COALESCE(u.r, 0) > 0 THEN u.r ELSE 1 END AS HUGEINT) AS rr,
           CAST(COALESCE(t.n, 1) AS HUGEINT) AS n,
           CAST(COALESCE(t.C, 3) AS HUGEINT) AS c,
           CAST(COALESCE(t.X, 0) AS HUGEINT) AS x
    FROM act a
    LEFT JOIN u ON u.me = a.me AND u.account_id = a.account_id
    LEFT JOIN t ON t.me = a.me AND t.account_id = a.account_id
    LEFT JOIN ch ON ch.me = a.me AND ch.account_id = a.account_id
), z AS (
    SELECT *, GREATEST(100 * rr - 10 * e, 0) AS ep,
           CAST(CAST((2 * (40 * us * n * rr + 600 * c * rr + 15 * GREATEST(100 * rr - 10 * e, 0) * n
                           + 1500 * (n - x) * rr) + n * rr) // (2 * n * rr) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS hs
    FROM v
)
SELECT month_start, account_id, CAST(mrr AS DECIMAL(20,2)) AS mrr,
       CAST(us AS DECIMAL(5,2)) AS usage_score,
       CAST(CAST((2 * 20 * c * 100 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS csat_score,
       CAST(CAST((2 * ep * 100 + rr) // (2 * rr) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS error_score,
       CAST(CAST((2 * 100 * (n - x) * 100 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS escalation_score,
       hs AS health_score,
       CASE WHEN hs < 40 THEN 'High Risk' WHEN hs <= 70 THEN 'Medium Risk' ELSE 'Healthy' END AS risk_category,
       churned AS churned_within_lookback
FROM z
