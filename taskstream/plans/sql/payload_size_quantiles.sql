-- Payload size per partition: exact count, total, maximum and rank-ceil(q * n) quantiles.
WITH sizes AS (
    SELECT DISTINCT topic, "partition", "offset", octet_length(value) AS size
    FROM topic_messages WHERE value IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY size) AS r,
           count(*) OVER (PARTITION BY "partition") AS n
    FROM sizes
)
SELECT "partition", max(n) AS n, sum(size) AS total_bytes, max(size) AS max_bytes,
       max(size) FILTER (WHERE r = ceil(0.5 * n)) AS p50,
       max(size) FILTER (WHERE r = ceil(0.9 * n)) AS p90,
       max(size) FILTER (WHERE r = ceil(0.99 * n)) AS p99
FROM ranked
GROUP BY "partition"
