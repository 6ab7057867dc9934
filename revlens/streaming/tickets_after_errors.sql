WITH errors AS (
    SELECT DISTINCT usage_id, account_id, usage_date, error_count
    FROM feature_usage JOIN subscriptions USING (subscription_id) WHERE error_count > 0
), t AS (
    SELECT DISTINCT ticket_id, account_id, CAST(submitted_at AS DATE) AS ticket_date FROM support_tickets
)
SELECT ticket_id, account_id, count(*) AS error_records, CAST(sum(error_count) AS BIGINT) AS errors, max(usage_date) AS last_error_date
FROM t JOIN errors USING (account_id)
WHERE usage_date BETWEEN ticket_date - 7 AND ticket_date
GROUP BY ticket_id, account_id
