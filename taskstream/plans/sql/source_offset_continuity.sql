-- Batches whose sources do not start where the previous batch's latest report ended.
WITH reports AS (SELECT DISTINCT ON (run_id, batch_id) * FROM progress_reports),
latest AS (
    SELECT query_id, batch_id, sources
    FROM reports
    QUALIFY row_number() OVER (PARTITION BY query_id, batch_id ORDER BY ts DESC, run_id DESC) = 1
),
firsts AS (SELECT query_id, min(batch_id) AS first_batch FROM latest GROUP BY query_id),
cur AS (
    SELECT l.query_id, l.batch_id, s.i - 1 AS source_index, l.sources[s.i].startOffset AS start_offset
    FROM latest l JOIN firsts f USING (query_id), range(1, len(l.sources) + 1) s(i)
    WHERE l.batch_id > f.first_batch
),
prev AS (
    SELECT query_id, batch_id + 1 AS batch_id, s.i - 1 AS source_index, sources[s.i].endOffset AS previous_end
    FROM latest, range(1, len(sources) + 1) s(i)
),
prev_batch AS (SELECT DISTINCT query_id, batch_id + 1 AS batch_id FROM latest)
SELECT c.query_id, c.batch_id, CAST(c.source_index AS INTEGER) AS source_index,
       CASE WHEN pb.batch_id IS NULL THEN 'missing_previous' ELSE 'gap' END AS kind,
       c.start_offset,
       CASE WHEN pb.batch_id IS NULL THEN NULL ELSE p.previous_end END AS previous_end
FROM cur c
LEFT JOIN prev_batch pb USING (query_id, batch_id)
LEFT JOIN prev p USING (query_id, batch_id, source_index)
WHERE pb.batch_id IS NULL OR json(c.start_offset) IS DISTINCT FROM json(p.previous_end)
