-- Per ticket priority over distinct tickets: volume, mean and exact median
-- resolution, first response, imputed CSAT, escalation, breaches, open.
WITH tk AS (SELECT DISTINCT * FROM support_tickets),
g AS (
    SELECT priority, COUNT(*) AS n,
           SUM(CAST(resolution_time_hours * 100 AS HUGEINT)) AS hc, COUNT(resolution_time_hours) AS hn,
           SUM(first_response_time_minutes) AS fs, COUNT(first_response_time_minutes) AS fn,
           SUM(COALESCE(satisfaction_score, 3)) AS cs,
           COUNT(*) FILTER (WHERE escalation_flag) AS esc,
           COUNT(*) FILTER (WHERE resolution_time_hours > CASE priority WHEN 'urgent' THEN 4
                  WHEN 'high' THEN 8 WHEN 'medium' THEN 24 WHEN 'low' THEN 48 END) AS br,
           COUNT(*) FILTER (WHERE closed_at IS NULL) AS op,
           list_sort(list(resolution_time_hours) FILTER (WHERE resolution_time_hours IS NOT NULL)) AS hl
    FROM tk GROUP BY priority
), m AS (
    SELECT *, CASE WHEN hn > 0 THEN CAST((hl[(hn + 1) // 2] + hl[hn // 2 + 1]) * 100 AS HUGEINT) END AS mid2
    FROM g
)
SELECT priority, CAST(n AS BIGINT) AS total_tickets,
       CAST(CAST((2 * hc + 10 * hn) // NULLIF(20 * hn, 0) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(12,1)) AS avg_resolution_hrs,
       CAST(CAST((2 * mid2 + 20) // 40 AS DECIMAL(38,0)) * 0.1 AS DECIMAL(12,1)) AS median_resolution_hrs,
       CAST((2 * CAST(fs AS HUGEINT) + fn) // NULLIF(2 * fn, 0) AS DECIMAL(12,0)) AS avg_first_response_mins,
       CAST(CAST((2 * CAST(cs AS HUGEINT) * 100 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS avg_csat,
       CAST(CAST((2 * CAST(esc AS HUGEINT) * 1000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) AS escalation_rate_pct,
       CAST(br AS BIGINT) AS sla_breaches,
       CAST(CAST((2 * CAST(br AS HUGEINT) * 1000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) AS sla_breach_pct,
       CAST(op AS BIGINT) AS open_tickets
FROM m
