-- Events by preceding plan change (NULL flags count as not set) and share.
WITH b AS (
    SELECT CASE WHEN preceding_upgrade_flag IS TRUE AND preceding_downgrade_flag IS TRUE THEN 'both'
                WHEN preceding_upgrade_flag IS TRUE THEN 'upgrade_only'
                WHEN preceding_downgrade_flag IS TRUE THEN 'downgrade_only'
                ELSE 'neither' END AS bucket
    FROM churn_events
), g AS (SELECT bucket, COUNT(*) AS n FROM b GROUP BY bucket),
t AS (SELECT SUM(n) AS total FROM g)
SELECT bucket, CAST(n AS BIGINT) AS churn_events,
       CAST(CAST((2 * CAST(n AS HUGEINT) * 1000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) AS share_pct
FROM g, t
