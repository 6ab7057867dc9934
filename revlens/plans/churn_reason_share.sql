-- Events per reason and share of all events (1 place, half away from zero).
WITH g AS (SELECT reason_code, COUNT(*) AS n FROM churn_events GROUP BY reason_code),
t AS (SELECT SUM(n) AS total FROM g)
SELECT reason_code, CAST(n AS BIGINT) AS churn_events,
       CAST(CAST((2 * CAST(n AS HUGEINT) * 1000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) AS share_pct
FROM g, t
