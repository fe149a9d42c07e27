-- Tasks per exact bug_type value (null included) and their share of all rows.
SELECT bug_type, count(*) AS tasks, count(*) / (SELECT count(*) FROM stored_tasks)::DOUBLE AS share
FROM stored_tasks
GROUP BY bug_type
