-- Dataset items as task records: import renamed import_, an absent test_setup as ''.
SELECT task_id, prompt, declaration, canonical_solution, buggy_solution, bug_type, failure_symptoms,
       entry_point, "import" AS import_, '' AS test_setup, test, example_test, signature, docstring,
       instruction
FROM task_items
