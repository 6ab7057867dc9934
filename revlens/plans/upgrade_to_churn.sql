WITH followed AS (
  SELECT subscription_id, account_id, plan_tier, start_date AS upgrade_date,
         (SELECT MIN(churn_date) FROM churn_events c WHERE c.account_id = s.account_id AND c.churn_date > s.start_date
            AND c.churn_date <= LEAST(s.start_date + 90, DATE '2024-12-31')) AS churn_date
  FROM subscriptions s WHERE NOT is_trial AND mrr_amount > 0 AND upgrade_flag AND start_date <= DATE '2024-12-31'
), spans AS (SELECT *, COALESCE(churn_date, LEAST(upgrade_date + 90, DATE '2024-12-31')) AS until FROM followed),
uses AS (
  SELECT s.subscription_id, SUM(usage_count) AS n, SUM(error_count) AS errors
  FROM spans s JOIN (SELECT DISTINCT ON (usage_id) * FROM feature_usage) u
    ON u.subscription_id = s.subscription_id AND u.usage_date BETWEEN s.upgrade_date AND s.until
  GROUP BY s.subscription_id
), tickets AS (
  SELECT s.subscription_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE escalation_flag) AS escalations, SUM(COALESCE(satisfaction_score, 3)) AS csat
  FROM spans s JOIN (SELECT DISTINCT ON (ticket_id) * FROM support_tickets) t
    ON t.account_id = s.account_id AND t.submitted_at::DATE BETWEEN s.upgrade_date AND s.until
  GROUP BY s.subscription_id
)
SELECT subscription_id, account_id, plan_tier, upgrade_date, churn_date,
       CASE WHEN churn_date IS NOT NULL THEN 'churned' WHEN upgrade_date + 90 > DATE '2024-12-31' THEN 'unknown' ELSE 'retained' END AS outcome,
       COALESCE(u.n, 0)::BIGINT AS total_usage, COALESCE(u.errors, 0)::BIGINT AS total_errors,
       COALESCE(t.n, 0) AS tickets, COALESCE(t.escalations, 0) AS escalations,
       (((200 * t.csat + t.n) // (2 * t.n))::DECIMAL(12,0) * 0.01::DECIMAL(3,2))::DECIMAL(14,2) AS avg_csat
FROM spans LEFT JOIN uses u USING (subscription_id) LEFT JOIN tickets t USING (subscription_id)
