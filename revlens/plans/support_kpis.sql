-- Overall mean resolution, escalation rate and open tickets over distinct tickets.
WITH t AS (SELECT DISTINCT * FROM support_tickets),
g AS (
    SELECT COUNT(*) AS n, SUM(CAST(resolution_time_hours * 100 AS HUGEINT)) AS hc,
           COUNT(resolution_time_hours) AS hn, COUNT(*) FILTER (WHERE escalation_flag) AS e,
           COUNT(*) FILTER (WHERE closed_at IS NULL) AS o
    FROM t
)
SELECT CAST(n AS BIGINT) AS total_tickets,
       CAST(CAST((2 * hc + 10 * hn) // NULLIF(20 * hn, 0) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(12,1)) AS avg_resolution_hrs,
       CAST(CAST((2 * CAST(e AS HUGEINT) * 1000 + n) // NULLIF(2 * n, 0) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) AS escalation_rate_pct,
       CAST(o AS BIGINT) AS open_tickets
FROM g
