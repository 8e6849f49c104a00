WITH paired AS (
    SELECT *, lead(id) OVER process AS next_id, lead(name_pr) OVER process AS next_name,
        lead(created_at) OVER process AS next_time
    FROM process_log
    WINDOW process AS (PARTITION BY regexp_replace(name_pr, '_(start|end)$', '') ORDER BY id)
)
SELECT id, name_pr, created_at, next_id,
    CASE WHEN next_id IS NULL OR ends_with(next_name, 'start') THEN 'unfinished'
         WHEN ends_with(next_name, 'end') AND next_time > created_at + INTERVAL 1 HOUR THEN 'slow' END AS problem
FROM paired
WHERE ends_with(name_pr, 'start') AND problem IS NOT NULL
