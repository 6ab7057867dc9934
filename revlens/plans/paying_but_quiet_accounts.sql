WITH paying AS (
    SELECT account_id, CAST(sum(mrr_amount) AS DECIMAL(20, 2)) AS mrr
    FROM subscriptions
    WHERE NOT is_trial AND mrr_amount > 0 AND start_date <= DATE '2024-12-31'
        AND (end_date IS NULL OR end_date > DATE '2024-12-31') AND account_id IS NOT NULL
    GROUP BY account_id
), days AS (
    SELECT DISTINCT account_id, usage_date
    FROM feature_usage JOIN subscriptions USING (subscription_id) WHERE usage_date <= DATE '2024-12-31'
), ordered AS (
    SELECT account_id, usage_date,
        usage_date - lag(usage_date) OVER (PARTITION BY account_id ORDER BY usage_date) AS pause,
        usage_date - CAST(row_number() OVER (PARTITION BY account_id ORDER BY usage_date) AS INTEGER) AS run
    FROM days
), runs AS (
    SELECT account_id, run, count(*) AS length, max(pause) AS pause, max(usage_date) AS last_used FROM ordered GROUP BY account_id, run
), habits AS (
    SELECT account_id, sum(length) AS used_days, max(length) AS longest_run, max(pause) AS longest_pause, max(last_used) AS last_used
    FROM runs GROUP BY account_id
)
SELECT account_id, mrr, CAST(coalesce(used_days, 0) AS BIGINT) AS used_days, CAST(coalesce(longest_run, 0) AS INTEGER) AS longest_run,
    CAST(coalesce(longest_pause, 0) AS INTEGER) AS longest_pause, last_used, CAST(DATE '2024-12-31' - last_used AS INTEGER) AS quiet_days,
    last_used IS NULL OR DATE '2024-12-31' - last_used > coalesce(longest_pause, 0) AS went_quiet
FROM paying LEFT JOIN habits USING (account_id)
