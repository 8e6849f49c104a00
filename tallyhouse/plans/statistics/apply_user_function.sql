SELECT task_run_id, regexp_replace(string_split(error_desc, chr(10))[1], '[0-9]+', '#', 'g') AS error_pattern
FROM task_runs
