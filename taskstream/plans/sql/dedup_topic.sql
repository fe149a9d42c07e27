-- The topic with each (topic, partition, offset) once.
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp", timestampType
FROM topic_messages
