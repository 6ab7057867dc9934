-- Counts every account's paid subscriptions day by day.
WITH days AS (
  SELECT account_id, mrr_amount,
         unnest(range(start_date, LEAST(COALESCE(end_date, DATE '2025-01-01'), DATE '2025-01-01'), INTERVAL 1 DAY))::DATE AS day
  FROM subscriptions WHERE NOT is_trial AND mrr_amount > 0 AND account_id IS NOT NULL
), held AS (
  SELECT account_id, day, COUNT(*) AS n, SUM(mrr_amount) AS mrr FROM days GROUP BY ALL
), peaks AS (
  SELECT account_id, MAX(n) AS peak, COALESCE(MAX(n) FILTER (WHERE day = DATE '2024-12-31'), 0) AS now FROM held GROUP BY account_id
)
SELECT account_id, peak AS peak_subscriptions, MIN(day) AS reached_on, COUNT(*) AS days_at_peak,
       arg_min(mrr, day)::DECIMAL(20,2) AS mrr_at_peak, now AS subscriptions_now
FROM held JOIN peaks USING (account_id) WHERE n = peak GROUP BY account_id, peak, now
