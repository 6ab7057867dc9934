-- The 10 features with most usage on paid subscriptions (distinct usage rows).
WITH g AS (
    SELECT u.feature_name, SUM(u.usage_count) AS total_usage
    FROM (SELECT DISTINCT * FROM feature_usage) u
    JOIN subscriptions s ON s.subscription_id = u.subscription_id
    WHERE s.is_trial = false AND s.mrr_amount > 0
    GROUP BY u.feature_name
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_usage DESC NULLS LAST, feature_name ASC NULLS LAST) AS INTEGER) AS rank,
       feature_name, CAST(total_usage AS BIGINT) AS total_usage
FROM g
ORDER BY rank
LIMIT 10
