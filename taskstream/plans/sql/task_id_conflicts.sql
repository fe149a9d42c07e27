-- Normal forms of task_id with several spellings or several distinct conformed records.
WITH conformed AS (
    SELECT lower(regexp_replace(task_id, '^\s+|\s+$', '', 'g')) AS normal_id, task_id,
           {'task_id': task_id, 'prompt': prompt, 'declaration': declaration,
            'canonical_solution': canonical_solution, 'buggy_solution': buggy_solution,
            'bug_type': bug_type, 'failure_symptoms': failure_symptoms, 'entry_point': entry_point,
            'import_': "import", 'test_setup': '', 'test': test, 'example_test': example_test,
            'signature': signature, 'docstring': docstring, 'instruction': instruction} AS record
    FROM task_items
)
SELECT normal_id, list_sort(list(DISTINCT task_id)) AS spellings, count(DISTINCT record) AS records,
       count(*) AS rows
FROM conformed
GROUP BY normal_id
HAVING count(DISTINCT task_id) >= 2 OR count(DISTINCT record) >= 2
