-- Per distinct ticket: SLA hours by exact priority, breach and open flags.
WITH t AS (SELECT DISTINCT ticket_id, priority, resolution_time_hours, closed_at FROM support_tickets)
SELECT ticket_id, priority,
       CAST(CASE priority WHEN 'urgent' THEN 4 WHEN 'high' THEN 8 WHEN 'medium' THEN 24 WHEN 'low' THEN 48 END AS INTEGER) AS sla_hours,
       COALESCE(resolution_time_hours > CASE priority WHEN 'urgent' THEN 4 WHEN 'high' THEN 8
                WHEN 'medium' THEN 24 WHEN 'low' THEN 48 END, false) AS breached,
       closed_at IS NULL AS is_open
FROM t
