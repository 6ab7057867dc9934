WITH t AS (
    SELECT DISTINCT ticket_id, account_id, CAST(submitted_at AS DATE) AS ticket_date, priority, resolution_time_hours
    FROM support_tickets
), held AS (
    SELECT ticket_id, count(*) AS subscriptions, sum(mrr_amount) AS mrr,
        max({
            'rank': CASE plan_tier WHEN 'Enterprise' THEN 3 WHEN 'Pro' THEN 2 ELSE 1 END,
            'known': plan_tier IS NOT NULL, 'tier': coalesce(plan_tier, '')
        }) AS top
    FROM t JOIN subscriptions s ON s.account_id = t.account_id
        AND NOT is_trial AND mrr_amount > 0 AND start_date <= ticket_date AND (end_date IS NULL OR end_date > ticket_date)
    GROUP BY ticket_id
)
SELECT ticket_id, account_id, ticket_date, priority,
    coalesce(subscriptions, 0) AS subscriptions,
    CAST(coalesce(mrr, 0) AS DECIMAL(20, 2)) AS mrr,
    CASE WHEN top.known THEN top.tier END AS top_tier,
    coalesce(resolution_time_hours > CASE priority WHEN 'urgent' THEN 4 WHEN 'high' THEN 8 WHEN 'medium' THEN 24 WHEN 'low' THEN 48 END, false)
        AS breached
FROM t LEFT JOIN held USING (ticket_id)
