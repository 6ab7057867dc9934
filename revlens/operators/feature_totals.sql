-- Adoption totals per feature and subscription tier over paid subscriptions.
WITH g AS (
    SELECT u.feature_name, s.plan_tier, COUNT(*) AS ec, SUM(u.usage_count) AS tu,
           SUM(u.usage_duration_secs) AS ds, COUNT(u.usage_duration_secs) AS dn,
           SUM(u.error_count) AS es, COUNT(u.error_count) AS en,
           COUNT(*) FILTER (WHERE u.is_beta_feature) AS be
    FROM (SELECT DISTINCT * FROM feature_usage) u
    JOIN subscriptions s ON s.subscription_id = u.subscription_id
    WHERE s.is_trial = false AND s.mrr_amount > 0
    GROUP BY u.feature_name, s.plan_tier
)
SELECT feature_name, plan_tier, CAST(ec AS BIGINT) AS event_count, CAST(tu AS BIGINT) AS total_usage,
       CAST(CAST((2 * CAST(ds AS HUGEINT) * 10 + dn) // NULLIF(2 * dn, 0) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(14,1)) AS avg_duration_secs,
       CAST(CAST((2 * CAST(es AS HUGEINT) * 100 + en) // NULLIF(2 * en, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) AS avg_errors,
       CAST(be AS BIGINT) AS beta_events,
       CAST(CASE WHEN be > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_beta_feature
FROM g
