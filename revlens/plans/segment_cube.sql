-- Accounts with their revenue and churn, grouped by every subset of four attributes.
WITH revenue AS (
  SELECT account_id,
         SUM(mrr_amount) FILTER (WHERE start_date <= DATE '2024-12-31' AND (end_date IS NULL OR end_date > DATE '2024-12-31')) AS mrr,
         COUNT(*) FILTER (WHERE upgrade_flag) AS upgrades,
         COUNT(*) FILTER (WHERE downgrade_flag) AS downgrades
  FROM subscriptions WHERE NOT is_trial AND mrr_amount > 0 GROUP BY account_id
), churn AS (
  SELECT account_id, COUNT(*) AS events, COUNT(*) FILTER (WHERE is_reactivation) AS reactivations
  FROM churn_events GROUP BY account_id
), cube AS (
  SELECT concat_ws(',', CASE WHEN GROUPING(industry) = 0 THEN 'industry' END, CASE WHEN GROUPING(plan_tier) = 0 THEN 'plan_tier' END,
                   CASE WHEN GROUPING(country) = 0 THEN 'country' END,
                   CASE WHEN GROUPING(referral_source) = 0 THEN 'referral_source' END) AS grouped_by,
         industry, plan_tier, country, referral_source,
         COUNT(*) AS accounts, COUNT(mrr) AS active_accounts, COALESCE(SUM(mrr), 0)::DECIMAL(20,2) AS mrr,
         COALESCE(SUM(upgrades), 0)::BIGINT AS upgrades, COALESCE(SUM(downgrades), 0)::BIGINT AS downgrades,
         COALESCE(SUM(events), 0)::BIGINT AS churn_events, COUNT(events) AS churned_accounts,
         COALESCE(SUM(reactivations), 0)::BIGINT AS reactivations
  FROM accounts LEFT JOIN revenue USING (account_id) LEFT JOIN churn USING (account_id)
  GROUP BY CUBE (industry, plan_tier, country, referral_source)
)
SELECT grouped_by, industry, plan_tier, country, referral_source, accounts, active_accounts, mrr,
       CASE WHEN active_accounts > 0
            THEN (((mrr * 200)::HUGEINT + active_accounts) // (2 * active_accounts))::DECIMAL(20,0) * 0.01::DECIMAL(3,2) END::DECIMAL(20,2) AS arpu,
       upgrades, downgrades, churn_events, churned_accounts, reactivations
FROM cube
