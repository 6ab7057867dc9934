-- Breach count and rate per priority over distinct tickets.
WITH t AS (SELECT DISTINCT ticket_id, priority, resolution_time_hours FROM support_tickets),
g AS (
    SELECT priority, COUNT(*) AS n,
           COUNT(*) FILTER (WHERE resolution_time_hours > CASE priority WHEN 'urgent' THEN 4
                  WHEN 'high' THEN 8 WHEN 'medium' THEN 24 WHEN 'low' THEN 48 END) AS b
    FROM t GROUP BY priority
)
SELECT priority, CAST(n AS BIGINT) AS total_tickets, CAST(b AS BIGINT) AS sla_breaches,
       CAST(CAST((2 * CAST(b AS HUGEINT) * 1000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) AS sla_breach_pct
FROM g
