-- Rows read, distinct rows kept, repeats removed and keys still repeated.
SELECT 'feature_usage' AS table_name,
       CAST((SELECT COUNT(*) FROM feature_usage) AS BIGINT) AS rows_read,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM feature_usage)) AS BIGINT) AS rows_kept,
       CAST((SELECT COUNT(*) FROM feature_usage) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM feature_usage)) AS BIGINT) AS repeats_removed,
       CAST((SELECT COUNT(*) FROM (SELECT usage_id FROM (SELECT DISTINCT * FROM feature_usage)
                                   GROUP BY usage_id HAVING COUNT(*) > 1)) AS BIGINT) AS keys_repeated
UNION ALL
SELECT 'support_tickets',
       (SELECT COUNT(*) FROM support_tickets),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM support_tickets)),
       (SELECT COUNT(*) FROM support_tickets) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM support_tickets)),
       (SELECT COUNT(*) FROM (SELECT ticket_id FROM (SELECT DISTINCT * FROM support_tickets)
                              GROUP BY ticket_id HAVING COUNT(*) > 1))
