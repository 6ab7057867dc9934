WITH used AS (
    SELECT DISTINCT account_id, CAST(date_trunc('quarter', usage_date) AS DATE) AS quarter, feature_name AS f
    FROM feature_usage JOIN subscriptions USING (subscription_id)
    WHERE usage_date >= DATE '2023-01-01' AND usage_date < DATE '2024-10-01' AND account_id IS NOT NULL AND feature_name IS NOT NULL
), cases AS (
    SELECT DISTINCT account_id, quarter, EXISTS (
        SELECT 1 FROM subscriptions s WHERE s.account_id = used.account_id AND NOT is_trial AND mrr_amount > 0 AND upgrade_flag
            AND start_date >= quarter + INTERVAL 3 MONTH AND start_date < quarter + INTERVAL 6 MONTH
    ) AS upgraded
    FROM used
), held AS (
    SELECT f AS feature_1, NULL AS feature_2, NULL AS feature_3, account_id, quarter FROM used
    UNION ALL SELECT a.f, b.f, NULL, a.account_id, a.quarter
        FROM used a JOIN used b ON a.account_id = b.account_id AND a.quarter = b.quarter AND a.f < b.f
    UNION ALL SELECT a.f, b.f, c.f, a.account_id, a.quarter
        FROM used a JOIN used b ON a.account_id = b.account_id AND a.quarter = b.quarter AND a.f < b.f
        JOIN used c ON a.account_id = c.account_id AND a.quarter = c.quarter AND b.f < c.f
), counted AS (
    SELECT feature_1, feature_2, feature_3, count(*) AS cases, count_if(upgraded) AS upgraded_cases
    FROM held JOIN cases USING (account_id, quarter) GROUP BY ALL
)
SELECT feature_1, feature_2, feature_3, cases, upgraded_cases, upgraded_cases / cases AS confidence,
    upgraded_cases / cases / nullif((SELECT count_if(upgraded) / count(*) FROM cases), 0) AS lift
FROM counted WHERE cases * 100 >= (SELECT count(*) FROM cases)
