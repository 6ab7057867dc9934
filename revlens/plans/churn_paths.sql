WITH quarters AS (
    SELECT CAST(q AS DATE) AS quarter, CAST(q + INTERVAL 3 MONTH AS DATE) AS following
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-07-01', INTERVAL 3 MONTH) AS s(q)
), paid AS (
    SELECT * FROM subscriptions WHERE NOT is_trial AND mrr_amount > 0 AND account_id IS NOT NULL
), cases AS (
    SELECT DISTINCT account_id, quarter, EXISTS (
        SELECT 1 FROM churn_events c
        WHERE c.account_id = paid.account_id AND churn_date >= following AND churn_date < following + INTERVAL 3 MONTH
    ) AS churned
    FROM paid JOIN quarters ON start_date < following AND (end_date IS NULL OR end_date >= following)
), events AS (
    SELECT account_id, start_date AS day, 'upgrade' AS step FROM paid WHERE upgrade_flag
    UNION SELECT account_id, start_date, 'downgrade' FROM paid WHERE downgrade_flag
    UNION SELECT account_id, CAST(submitted_at AS DATE), 'ticket' FROM support_tickets
    UNION SELECT account_id, CAST(submitted_at AS DATE), 'escalation' FROM support_tickets WHERE escalation_flag
    UNION SELECT account_id, usage_date, CASE WHEN is_beta_feature THEN 'beta_error' ELSE 'error' END
        FROM feature_usage JOIN subscriptions USING (subscription_id) WHERE error_count > 0
    UNION SELECT account_id, churn_date, 'churn' FROM churn_events
), steps AS (
    SELECT account_id, quarter, churned, day, step
    FROM cases JOIN events USING (account_id) WHERE day >= quarter AND day < quarter + INTERVAL 3 MONTH
), held AS (
    SELECT account_id, quarter, churned, step AS pattern FROM steps
    UNION SELECT a.account_id, a.quarter, a.churned, a.step || ' > ' || b.step
        FROM steps a JOIN steps b ON a.account_id = b.account_id AND a.quarter = b.quarter AND a.day < b.day
    UNION SELECT a.account_id, a.quarter, a.churned, a.step || ' > ' || b.step || ' > ' || c.step
        FROM steps a JOIN steps b ON a.account_id = b.account_id AND a.quarter = b.quarter AND a.day < b.day
        JOIN steps c ON a.account_id = c.account_id AND a.quarter = c.quarter AND b.day < c.day
)
SELECT pattern, count(*) AS cases, count_if(churned) AS churned_cases,
    count_if(churned) / count(*) / nullif((SELECT count_if(churned) / count(*) FROM cases), 0) AS lift
FROM held GROUP BY pattern
