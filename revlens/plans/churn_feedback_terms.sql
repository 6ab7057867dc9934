WITH events AS (
  SELECT reason_code, list_distinct(list_transform(regexp_extract_all(feedback_text, '[\p{L}\p{M}\p{Nd}]+'), lambda w: lower(w))) AS words
  FROM churn_events
), counted AS (SELECT * FROM events WHERE len(words) > 0),
reasons AS (SELECT reason_code, COUNT(*) AS reason_events FROM counted GROUP BY reason_code),
terms AS (SELECT reason_code, word, COUNT(*) AS events FROM (SELECT reason_code, unnest(words) AS word FROM counted) GROUP BY ALL),
overall AS (SELECT word, SUM(events)::BIGINT AS word_events FROM terms GROUP BY word)
SELECT t.reason_code, t.word, t.events, r.reason_events,
       (t.events::DOUBLE / r.reason_events) / (o.word_events::DOUBLE / (SELECT COUNT(*) FROM counted)) AS lift
FROM terms t JOIN reasons r ON t.reason_code IS NOT DISTINCT FROM r.reason_code JOIN overall o USING (word)
