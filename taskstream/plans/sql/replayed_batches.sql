-- Batches of a query reported by two or more runs, with the latest report's row count.
WITH reports AS (SELECT DISTINCT ON (run_id, batch_id) * FROM progress_reports),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id, batch_id ORDER BY ts DESC, run_id DESC) AS rn
    FROM reports
)
SELECT query_id, batch_id, count(DISTINCT run_id) AS runs, min(ts) AS first_ts, max(ts) AS last_ts,
       max(num_input_rows) FILTER (WHERE rn = 1) AS rows_each
FROM ranked
GROUP BY query_id, batch_id
HAVING count(DISTINCT run_id) >= 2
