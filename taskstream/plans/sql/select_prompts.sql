-- Each stored task's key and prompt, as stored.
SELECT task_id, prompt FROM stored_tasks
