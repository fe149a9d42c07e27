-- Per record field: rows, nulls, empty strings and white-space-only strings.
SELECT 'prompt' AS field, count(*) AS rows,
       count(*) FILTER (WHERE prompt IS NULL) AS nulls,
       count(*) FILTER (WHERE prompt = '') AS empties,
       count(*) FILTER (WHERE prompt <> '' AND regexp_full_match(prompt, '\s+')) AS blanks
FROM stored_tasks
UNION ALL
SELECT 'declaration' AS field, count(*) AS rows,
       count(*) FILTER (WHERE declaration IS NULL) AS nulls,
       count(*) FILTER (WHERE declaration = '') AS empties,
       count(*) FILTER (WHERE declaration <> '' AND regexp_full_match(declaration, '\s+')) AS blanks
FROM stored_tasks
UNION ALL
SELECT 'canonical_solution' AS field, count(*) AS rows,
       count(*) FILTER (WHERE canonical_solution IS NULL) AS nulls,
       count(*) FILTER (WHERE canonical_solution = '') AS empties,
       count(*) FILTER (WHERE canonical_solution <> '' AND regexp_full_match(canonical_solution, '\s+')) AS blanks
FROM stored_tasks
UNION ALL
SELECT 'buggy_solution' AS field, count(*) AS rows,
       count(*) FILTER (WHERE buggy_solution IS NULL) AS nulls,
       count(*) FILTER (WHERE buggy_solution = '') AS empties,
       count(*) FILTER (WHERE buggy_solution <> '' AND regexp_full_match(buggy_solution, '\s+')) AS blanks
FROM stored_tasks
UNION ALL
SELECT 'bug_type' AS field, count(*) AS rows,
       count(*) FILTER (WHERE bug_type IS NULL) AS nulls,
       count(*) FILTER (WHERE bug_type = '') AS empties,
       count(*) FILTER (WHERE bug_type <> '' AND regexp_full_match(bug_type, '\s+')) AS blanks
FROM stored_tasks
UNION ALL
SELECT 'failure_symptoms' AS field, count(*) AS rows,
       count(*) FILTER (WHERE failure_symptoms IS NULL) AS nulls,
       count(*) FILTER (WHERE failure_symptoms = '') AS empties,
       count(*) FILTER (WHERE failure_symptoms <> '' AND regexp_full_match(failure_symptoms, '\s+')) AS blanks
FROM stored_tasks
UNION ALL
SELECT 'entry_point' AS field, count(*) AS rows,
       count(*) FILTER (WHERE entry_point IS NULL) AS nulls,
       count(*) FILTER (WHERE entry_point = '') AS empties,
       count(*) FILTER (WHERE entry_point <> '' AND regexp_full_match(entry_point, '\s+')) AS blanks
FROM stored_tasks
UNION ALL
SELECT 'import_' AS field, count(*) AS rows,
       count(*) FILTER (WHERE import_ IS NULL) AS nulls,
       count(*) FILTER (WHERE import_ = '') AS empties,
       count(*) FILTER (WHERE import_ <> '' AND regexp_full_match(import_, '\s+')) AS blanks
FROM stored_tasks
UNION ALL
SELECT 'test_setup' AS field, count(*) AS rows,
       count(*) FILTER (WHERE test_setup IS NULL) AS nulls,
       count(*) FILTER (WHERE test_setup = '') AS empties,
       count(*) FILTER (WHERE test_setup <> '' AND regexp_full_match(test_setup, '\s+')) AS blanks
FROM stored_tasks
UNION ALL
SELECT 'test' AS field, count(*) AS rows,
       count(*) FILTER (WHERE test IS NULL) AS nulls,
       count(*) FILTER (WHERE test = '') AS empties,
       count(*) FILTER (WHERE test <> '' AND regexp_full_match(test, '\s+')) AS blanks
FROM stored_tasks
UNION ALL
SELECT 'example_test' AS field, count(*) AS rows,
       count(*) FILTER (WHERE example_test IS NULL) AS nulls,
       count(*) FILTER (WHERE example_test = '') AS empties,
       count(*) FILTER (WHERE example_test <> '' AND regexp_full_match(example_test, '\s+')) AS blanks
FROM stored_tasks
UNION ALL
SELECT 'signature' AS field, count(*) AS rows,
       count(*) FILTER (WHERE signature IS NULL) AS nulls,
       count(*) FILTER (WHERE signature = '') AS empties,
       count(*) FILTER (WHERE signature <> '' AND regexp_full_match(signature, '\s+')) AS blanks
FROM stored_tasks
UNION ALL
SELECT 'docstring' AS field, count(*) AS rows,
       count(*) FILTER (WHERE docstring IS NULL) AS nulls,
       count(*) FILTER (WHERE docstring = '') AS empties,
       count(*) FILTER (WHERE docstring <> '' AND regexp_full_match(docstring, '\s+')) AS blanks
FROM stored_tasks
UNION ALL
SELECT 'instruction' AS field, count(*) AS rows,
       count(*) FILTER (WHERE instruction IS NULL) AS nulls,
       count(*) FILTER (WHERE instruction = '') AS empties,
       count(*) FILTER (WHERE instruction <> '' AND regexp_full_match(instruction, '\s+')) AS blanks
FROM stored_tasks
