-- Events of known accounts per calendar quarter and reason.
SELECT CAST(date_trunc('quarter', c.churn_date) AS DATE) AS churn_quarter, c.reason_code,
       CAST(COUNT(*) AS BIGINT) AS churn_events
FROM churn_events c JOIN accounts a ON a.account_id = c.account_id
GROUP BY 1, 2
