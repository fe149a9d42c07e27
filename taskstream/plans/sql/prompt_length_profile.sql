-- Prompt length in code points per task_id language prefix.
SELECT split_part(task_id, '/', 1) AS language,
       count(*) AS tasks,
       count(*) FILTER (WHERE prompt IS NULL OR prompt = '') AS null_or_empty,
       min(length(prompt)) FILTER (WHERE prompt <> '') AS min_chars,
       max(length(prompt)) FILTER (WHERE prompt <> '') AS max_chars,
       avg(length(prompt)) FILTER (WHERE prompt <> '') AS avg_chars
FROM stored_tasks
GROUP BY 1
