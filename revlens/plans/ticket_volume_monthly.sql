-- Distinct tickets per submission month and priority with breaches, escalations, open.
SELECT CAST(date_trunc('month', submitted_at) AS DATE) AS month_start, priority,
       CAST(COUNT(*) AS BIGINT) AS tickets,
       CAST(COUNT(*) FILTER (WHERE resolution_time_hours > CASE priority WHEN 'urgent' THEN 4
            WHEN 'high' THEN 8 WHEN 'medium' THEN 24 WHEN 'low' THEN 48 END) AS BIGINT) AS sla_breaches,
       CAST(COUNT(*) FILTER (WHERE escalation_flag) AS BIGINT) AS escalations,
       CAST(COUNT(*) FILTER (WHERE closed_at IS NULL) AS BIGINT) AS open_tickets
FROM (SELECT DISTINCT * FROM support_tickets)
GROUP BY 1, 2
