-- The stored table's current rows, bookkeeping columns dropped.
SELECT task_id, prompt, declaration, canonical_solution, buggy_solution, bug_type, failure_symptoms,
       entry_point, import_, test_setup, test, example_test, signature, docstring, instruction
FROM stored_tasks
