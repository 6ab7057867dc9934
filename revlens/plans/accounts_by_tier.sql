-- Account rows per account plan tier as stored.
SELECT plan_tier, CAST(COUNT(*) AS BIGINT) AS accounts FROM accounts GROUP BY plan_tier
