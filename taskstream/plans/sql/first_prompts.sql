-- The first stored prompt by task_id in byte order.
SELECT task_id, prompt FROM stored_tasks ORDER BY task_id LIMIT 1
