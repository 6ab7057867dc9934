-- Each account's latest churn (greatest date, ties to the greatest id).
WITH r AS (
    SELECT account_id, churn_event_id, churn_date, reason_code,
           ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY churn_date DESC, churn_event_id DESC) AS rn,
           COUNT(*) OVER (PARTITION BY account_id) AS n
    FROM churn_events WHERE account_id IS NOT NULL
)
SELECT account_id, churn_event_id, churn_date, reason_code, CAST(n AS BIGINT) AS churn_events
FROM r WHERE rn = 1 AND churn_date IS NOT NULL
