-- Share of all churn events flagged as reactivations.
WITH g AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE is_reactivation) AS r FROM churn_events)
SELECT CAST(n AS BIGINT) AS churn_events, CAST(r AS BIGINT) AS reactivations,
       CAST(CAST((2 * CAST(r AS HUGEINT) * 1000 + n) // NULLIF(2 * n, 0) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) AS reactivation_rate_pct
FROM g
