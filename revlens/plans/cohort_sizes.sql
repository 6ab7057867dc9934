-- Accounts per signup-month cohort (NULL month included).
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month,
       CAST(COUNT(DISTINCT account_id) AS BIGINT) AS cohort_size
FROM accounts GROUP BY 1
