-- Messages older than some earlier-offset message of their partition, with the lateness.
WITH msgs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages),
runs AS (
    SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM msgs
)
SELECT topic, "partition", "offset", "timestamp", epoch_us(earlier) - epoch_us("timestamp") AS lateness_us
FROM runs
WHERE earlier > "timestamp"
