-- Per query run: batches, rows read and time spent, over distinct reports.
WITH reports AS (SELECT DISTINCT ON (run_id, batch_id) * FROM progress_reports)
SELECT query_id, run_id, max(name) AS name, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       count(DISTINCT batch_id) AS batches, sum(num_input_rows) AS rows,
       sum(duration_ms.triggerExecution) AS trigger_ms, min(ts) AS started, max(ts) AS ended,
       avg(processed_rows_per_second) AS avg_processed_rate
FROM reports
GROUP BY query_id, run_id
