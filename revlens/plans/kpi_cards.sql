-- The five KPI cards for 2024-12 (previous values from 2024-11).
WITH months AS (
    SELECT CAST(m AS DATE) AS month_start,
           CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end
    FROM generate_series(DATE '2024-11-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS g(m)
), act AS (
    SELECT m.month_start, SUM(s.mrr_amount) AS mrr, COUNT(DISTINCT s.account_id) AS n
    FROM months m JOIN subscriptions s
      ON s.is_trial = false AND s.mrr_amount > 0 AND s.start_date <= m.month_end
     AND (s.end_date IS NULL OR s.end_date > m.month_end)
    GROUP BY m.month_start
), ch AS (
    SELECT CAST(date_trunc('month', churn_date) AS DATE) AS month_start, COUNT(DISTINCT account_id) AS c
    FROM churn_events WHERE churn_date BETWEEN DATE '2024-11-01' AND DATE '2024-12-31'
    GROUP BY 1
), k AS (
    SELECT m.month_start, CAST(COALESCE(a.mrr, 0) * 100 AS HUGEINT) AS mc, COALESCE(a.n, 0) AS n,
           COALESCE(c.c, 0) AS ch
    FROM months m LEFT JOIN act a ON a.month_start = m.month_start LEFT JOIN ch c ON c.month_start = m.month_start
), x AS (
    -- Exact numerator and positive denominator of each change; NULL means 0.
    SELECT k.month_start, k.mc, k.n, k.ch,
           CASE WHEN p.mc > 0 THEN k.mc - p.mc END AS mrr_num,
           CASE WHEN p.mc > 0 THEN p.mc END AS mrr_den,
           CASE WHEN p.n > 0 AND p.mc > 0 AND k.n > 0 THEN k.mc * p.n - p.mc * k.n
                WHEN p.n > 0 AND p.mc > 0 THEN -1 END AS arpu_num,
           CASE WHEN p.n > 0 AND p.mc > 0 AND k.n > 0 THEN p.mc * k.n
                WHEN p.n > 0 AND p.mc > 0 THEN 1 END AS arpu_den,
           k.n - COALESCE(p.n, 0) AS acc_diff,
           CASE WHEN p.ch > 0 THEN k.ch - p.ch END AS ch_num,
           CASE WHEN p.ch > 0 THEN p.ch END AS ch_den
    FROM k LEFT JOIN k p ON p.month_start = CAST(k.month_start - INTERVAL 1 MONTH AS DATE)
)
, cur AS (SELECT * FROM x WHERE month_start = DATE '2024-12-01')
SELECT 'mrr' AS kpi, CAST(CAST(mc AS DECIMAL(38,0)) * 0.01 AS DECIMAL(26,2)) AS value,
       CAST(COALESCE(CAST(sign(mrr_num) * ((2 * abs(mrr_num) * 1000000 + mrr_den) // (2 * mrr_den)) AS DECIMAL(38,0)) * 0.000001, 0) AS DECIMAL(20,6)) AS change, CASE WHEN COALESCE(mrr_num >= 0, true) THEN '▲ ' ELSE '▼ ' END || CAST(COALESCE(CAST((2 * abs(mrr_num) * 1000 + mrr_den) // (2 * mrr_den) AS DECIMAL(38,0)) * 0.1, CAST(0 AS DECIMAL(38,1))) AS VARCHAR) || '% MoM' AS label, CASE WHEN COALESCE(mrr_num >= 0, true) THEN '#22C55E' ELSE '#EF4444' END AS color FROM cur
UNION ALL SELECT 'arr', CAST(CAST(mc * 12 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(26,2)),
       CAST(COALESCE(CAST(sign(mrr_num) * ((2 * abs(mrr_num) * 1000000 + mrr_den) // (2 * mrr_den)) AS DECIMAL(38,0)) * 0.000001, 0) AS DECIMAL(20,6)), CASE WHEN COALESCE(mrr_num >= 0, true) THEN '▲ ' ELSE '▼ ' END || CAST(COALESCE(CAST((2 * abs(mrr_num) * 1000 + mrr_den) // (2 * mrr_den) AS DECIMAL(38,0)) * 0.1, CAST(0 AS DECIMAL(38,1))) AS VARCHAR) || '% MoM', CASE WHEN COALESCE(mrr_num >= 0, true) THEN '#22C55E' ELSE '#EF4444' END FROM cur
UNION ALL SELECT 'arpu', CAST(CAST((2 * mc + n) // NULLIF(2 * n, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(26,2)), CAST(COALESCE(CAST(sign(arpu_num) * ((2 * abs(arpu_num) * 1000000 + arpu_den) // (2 * arpu_den)) AS DECIMAL(38,0)) * 0.000001, 0) AS DECIMAL(20,6)), CASE WHEN COALESCE(arpu_num >= 0, true) THEN '▲ ' ELSE '▼ ' END || CAST(COALESCE(CAST((2 * abs(arpu_num) * 1000 + arpu_den) // (2 * arpu_den) AS DECIMAL(38,0)) * 0.1, CAST(0 AS DECIMAL(38,1))) AS VARCHAR) || '% MoM', CASE WHEN COALESCE(arpu_num >= 0, true) THEN '#22C55E' ELSE '#EF4444' END FROM cur
UNION ALL SELECT 'active_accounts', CAST(n AS DECIMAL(26,2)), CAST(acc_diff AS DECIMAL(20,6)), CASE WHEN acc_diff >= 0 THEN '▲ +' || CAST(acc_diff AS VARCHAR) || ' this month' ELSE '▼ -' || CAST(abs(acc_diff) AS VARCHAR) || ' this month' END, CASE WHEN acc_diff >= 0 THEN '#22C55E' ELSE '#EF4444' END FROM cur
UNION ALL SELECT 'churned_accounts', CAST(ch AS DECIMAL(26,2)), CAST(COALESCE(CAST(sign(ch_num) * ((2 * abs(ch_num) * 1000000 + ch_den) // (2 * ch_den)) AS DECIMAL(38,0)) * 0.000001, 0) AS DECIMAL(20,6)), CASE WHEN COALESCE(ch_num <= 0, true) THEN '▲ ' || CAST(COALESCE(CAST((2 * abs(ch_num) * 1000 + ch_den) // (2 * ch_den) AS DECIMAL(38,0)) * 0.1, CAST(0 AS DECIMAL(38,1))) AS VARCHAR) || '% improvement' ELSE '▼ Churn up ' || CAST(COALESCE(CAST((2 * abs(ch_num) * 1000 + ch_den) // (2 * ch_den) AS DECIMAL(38,0)) * 0.1, CAST(0 AS DECIMAL(38,1))) AS VARCHAR) || '%' END, CASE WHEN COALESCE(ch_num <= 0, true) THEN '#22C55E' ELSE '#EF4444' END FROM cur
