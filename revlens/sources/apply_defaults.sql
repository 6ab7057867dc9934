-- Churn events that have their refund column: nothing is filled in.
SELECT * FROM churn_events
