-- Exact rank quantiles (rank ceil(q * n)) and maximum of trigger time per query.
WITH reports AS (SELECT DISTINCT ON (run_id, batch_id) * FROM progress_reports),
vals AS (
    SELECT query_id, duration_ms.triggerExecution AS t,
           row_number() OVER (PARTITION BY query_id ORDER BY duration_ms.triggerExecution) AS r,
           count(*) OVER (PARTITION BY query_id) AS n
    FROM reports
    WHERE duration_ms.triggerExecution IS NOT NULL
)
SELECT query_id, max(n) AS n,
       max(t) FILTER (WHERE r = ceil(0.5 * n)) AS p50,
       max(t) FILTER (WHERE r = ceil(0.95 * n)) AS p95,
       max(t) FILTER (WHERE r = ceil(0.99 * n)) AS p99,
       max(t) AS max_ms
FROM vals
GROUP BY query_id
