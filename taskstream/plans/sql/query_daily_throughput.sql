-- Per query and UTC day: batches, empty batches, rows and trigger time.
WITH reports AS (SELECT DISTINCT ON (run_id, batch_id) * FROM progress_reports)
SELECT query_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS batches,
       count(*) FILTER (WHERE num_input_rows = 0) AS empty_batches, sum(num_input_rows) AS rows,
       coalesce(sum(duration_ms.triggerExecution), 0) AS trigger_ms,
       max(duration_ms.triggerExecution) AS max_trigger_ms
FROM reports
GROUP BY 1, 2
