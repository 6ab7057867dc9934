WITH months AS (SELECT m::DATE AS month_start FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) AS r(m)),
grid AS (SELECT * FROM months, (SELECT DISTINCT industry, plan_tier FROM accounts)),
revenue AS (
  SELECT month_start, a.industry, a.plan_tier, SUM(mrr_amount) AS mrr, COUNT(DISTINCT a.account_id) AS active_accounts
  FROM months, subscriptions s JOIN accounts a USING (account_id)
  WHERE NOT s.is_trial AND mrr_amount > 0 AND start_date <= last_day(month_start) AND (end_date IS NULL OR end_date > last_day(month_start))
  GROUP BY ALL
), churn AS (
  SELECT date_trunc('month', churn_date)::DATE AS month_start, industry, plan_tier, COUNT(DISTINCT account_id) AS churned_accounts
  FROM churn_events JOIN accounts USING (account_id) GROUP BY ALL
), kpis AS (
  SELECT g.*, COALESCE(mrr, 0)::DECIMAL(20,2) AS mrr, (COALESCE(mrr, 0) * 100)::HUGEINT AS cents,
         COALESCE(active_accounts, 0) AS n, COALESCE(churned_accounts, 0) AS churned
  FROM grid g
  LEFT JOIN revenue r ON r.month_start = g.month_start AND r.industry IS NOT DISTINCT FROM g.industry AND r.plan_tier IS NOT DISTINCT FROM g.plan_tier
  LEFT JOIN churn c ON c.month_start = g.month_start AND c.industry IS NOT DISTINCT FROM g.industry AND c.plan_tier IS NOT DISTINCT FROM g.plan_tier
), pairs AS (
  SELECT *, COALESCE(LAG(cents) OVER w, 0) AS p_cents, COALESCE(LAG(n) OVER w, 0) AS p_n, COALESCE(LAG(churned) OVER w, 0) AS p_churned
  FROM kpis WINDOW w AS (PARTITION BY industry, plan_tier ORDER BY month_start)
), ratios AS (
  SELECT *, cents - p_cents AS mrr_num, p_cents AS mrr_den,
         CASE WHEN n > 0 THEN cents * p_n - p_cents * n ELSE -1 END AS arpu_num,
         CASE WHEN p_n = 0 THEN 0 WHEN n > 0 THEN p_cents * n ELSE 1 END AS arpu_den,
         churned - p_churned AS churn_num, p_churned AS churn_den
  FROM pairs
)
SELECT month_start, industry, plan_tier, mrr, (mrr * 12)::DECIMAL(20,2) AS arr, n AS active_accounts,
       CASE WHEN n > 0 THEN ((cents * 20000 + n) // (2 * n))::DECIMAL(26,0) * 0.000001::DECIMAL(7,6) END::DECIMAL(26,6) AS arpu,
       churned AS churned_accounts,
       (CASE WHEN mrr_den > 0 THEN sign(mrr_num) * ((abs(mrr_num) * 2000000 + mrr_den) // (2 * mrr_den)) ELSE 0 END::DECIMAL(20,0) * 0.000001::DECIMAL(7,6))::DECIMAL(20,6) AS mrr_change,
       mrr_change AS arr_change,
       (CASE WHEN arpu_den > 0 THEN sign(arpu_num) * ((abs(arpu_num) * 2000000 + arpu_den) // (2 * arpu_den)) ELSE 0 END::DECIMAL(20,0) * 0.000001::DECIMAL(7,6))::DECIMAL(20,6) AS arpu_change,
       n - p_n AS accounts_change,
       (CASE WHEN churn_den > 0 THEN sign(churn_num) * ((abs(churn_num) * 2000000 + churn_den) // (2 * churn_den)) ELSE 0 END::DECIMAL(20,0) * 0.000001::DECIMAL(7,6))::DECIMAL(20,6) AS churn_change
FROM ratios
