-- Month starts each paid subscription touches, both ends included, open ones to 2024-12.
SELECT s.subscription_id, s.account_id, CAST(m AS DATE) AS activity_month
FROM subscriptions s,
     generate_series(CAST(date_trunc('month', s.start_date) AS DATE),
                     CAST(date_trunc('month', COALESCE(s.end_date, DATE '2024-12-31')) AS DATE),
                     INTERVAL 1 MONTH) AS g(m)
WHERE s.is_trial = false AND s.mrr_amount > 0 AND s.start_date IS NOT NULL
