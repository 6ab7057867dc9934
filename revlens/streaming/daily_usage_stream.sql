-- Final state of the stream: totals per usage day and feature over distinct usage rows.
SELECT usage_date, feature_name, CAST(COUNT(*) AS BIGINT) AS records,
       CAST(SUM(usage_count) AS BIGINT) AS total_usage, CAST(SUM(error_count) AS BIGINT) AS total_errors,
       CAST(COUNT(*) FILTER (WHERE is_beta_feature) AS BIGINT) AS beta_records
FROM (SELECT DISTINCT * FROM feature_usage)
GROUP BY usage_date, feature_name
