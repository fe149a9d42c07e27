-- Distinct messages per UTC hour window of producer time.
WITH msgs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages)
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS window_end,
       count(*) AS messages
FROM msgs
GROUP BY 1
