-- Daily calendar from the earliest to the latest business date in the tables.
WITH b AS (
    SELECT MIN(lo) AS lo, MAX(hi) AS hi FROM (
        SELECT MIN(signup_date) AS lo, MAX(signup_date) AS hi FROM accounts
        UNION ALL SELECT MIN(start_date), MAX(start_date) FROM subscriptions
        UNION ALL SELECT MIN(end_date), MAX(end_date) FROM subscriptions
        UNION ALL SELECT MIN(CAST(closed_at AS DATE)), MAX(CAST(closed_at AS DATE)) FROM support_tickets
        UNION ALL SELECT MIN(usage_date), MAX(usage_date) FROM feature_usage
        UNION ALL SELECT MIN(CAST(submitted_at AS DATE)), MAX(CAST(submitted_at AS DATE)) FROM support_tickets
        UNION ALL SELECT MIN(churn_date), MAX(churn_date) FROM churn_events)
), d AS (SELECT CAST(g AS DATE) AS date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS t(g))
SELECT date, CAST(date_trunc('month', date) AS DATE) AS month_start,
       CAST(date_trunc('quarter', date) AS DATE) AS quarter_start,
       CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       CAST(isodow(date) AS INTEGER) AS iso_weekday, date = last_day(date) AS is_month_end
FROM d
