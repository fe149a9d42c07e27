-- Share of a run's distinct batches that read no rows.
WITH reports AS (SELECT DISTINCT ON (run_id, batch_id) * FROM progress_reports)
SELECT query_id, run_id, count(DISTINCT batch_id) AS batches,
       count(DISTINCT batch_id) FILTER (WHERE num_input_rows = 0) AS empty,
       (count(DISTINCT batch_id) FILTER (WHERE num_input_rows = 0)) / count(DISTINCT batch_id)::DOUBLE AS share
FROM reports
GROUP BY query_id, run_id
