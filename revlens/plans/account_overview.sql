-- Per account: profile, active MRR at 2024-12-31 and fact counts.
WITH m AS (
    SELECT account_id, SUM(mrr_amount) AS mrr FROM subscriptions
    WHERE is_trial = false AND mrr_amount > 0 AND start_date <= DATE '2024-12-31'
      AND (end_date IS NULL OR end_date > DATE '2024-12-31')
    GROUP BY account_id
), s AS (SELECT account_id, COUNT(*) AS n FROM subscriptions GROUP BY account_id),
t AS (SELECT account_id, COUNT(DISTINCT ticket_id) AS n FROM support_tickets GROUP BY account_id),
c AS (SELECT account_id, COUNT(*) AS n, MAX(churn_date) AS d FROM churn_events GROUP BY account_id)
SELECT a.account_id, a.industry, a.plan_tier,
       CAST(COALESCE(m.mrr, 0) AS DECIMAL(20,2)) AS active_mrr,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS subscriptions,
       CAST(COALESCE(t.n, 0) AS BIGINT) AS tickets,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS churn_events,
       c.d AS last_churn_date
FROM accounts a
LEFT JOIN m ON m.account_id = a.account_id LEFT JOIN s ON s.account_id = a.account_id
LEFT JOIN t ON t.account_id = a.account_id LEFT JOIN c ON c.account_id = a.account_id
