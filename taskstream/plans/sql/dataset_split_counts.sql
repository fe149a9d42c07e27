-- Items, distinct tasks and items without imports per language and split.
SELECT language, split, count(*) AS items, count(DISTINCT task_id) AS tasks,
       count(*) FILTER (WHERE "import" IS NULL) AS missing_import
FROM task_items
GROUP BY language, split
