-- Per account since 2024-10-02: distinct usage records, usage and errors.
WITH u AS (SELECT DISTINCT * FROM feature_usage WHERE usage_date >= DATE '2024-10-02'),
g AS (
    SELECT s.account_id, COUNT(*) AS r, SUM(u.usage_count) AS tu, SUM(u.error_count) AS te,
           COUNT(u.error_count) AS en
    FROM u JOIN subscriptions s ON s.subscription_id = u.subscription_id
    WHERE s.account_id IS NOT NULL
    GROUP BY s.account_id
)
SELECT account_id, CAST(r AS BIGINT) AS usage_records, CAST(tu AS BIGINT) AS total_usage,
       CAST(te AS BIGINT) AS total_errors, CAST(en AS BIGINT) AS error_records,
       CAST(CAST((2 * CAST(te AS HUGEINT) * 1000000 + en) // NULLIF(2 * en, 0) AS DECIMAL(38,0)) * 0.000001
            AS DECIMAL(20,6)) AS avg_errors
FROM g
