-- Per account since 2024-10-02 00:00: distinct tickets, imputed CSAT, escalated share.
WITH t AS (SELECT DISTINCT * FROM support_tickets
           WHERE submitted_at >= TIMESTAMP '2024-10-02 00:00:00'),
g AS (SELECT account_id, COUNT(*) AS n, SUM(COALESCE(satisfaction_score, 3)) AS c,
             COUNT(*) FILTER (WHERE escalation_flag) AS x
      FROM t GROUP BY account_id)
SELECT account_id, CAST(n AS BIGINT) AS tickets, CAST(c AS BIGINT) AS csat_total, CAST(x AS BIGINT) AS escalations,
       CAST(CAST((2 * CAST(c AS HUGEINT) * 1000000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(20,6)) AS avg_csat,
       CAST(CAST((2 * CAST(x AS HUGEINT) * 1000000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(20,6)) AS escalation_share
FROM g
