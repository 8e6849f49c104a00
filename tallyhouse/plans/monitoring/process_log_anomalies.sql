WITH paired AS (
    SELECT *, lead(id) OVER process AS next_id, lead(name_pr) OVER process AS next_name,
        lead(created_at) OVER process AS next_time
    FROM process_log
    WINDOW process AS (PARTITION BY regexp_replace(name_pr, '_(start|end)$', '') ORDER BY id)
)
SELECT id, name_pr, status, created_at,
    CASE WHEN next_id IS NULL OR ends_with(next_name, 'start') THEN 'unfinished'
         WHEN ends_with(next_name, 'end') AND next_time > created_at + INTERVAL 1 HOUR THEN 'slow'
         WHEN created_at = newest AND created_at < TIMESTAMP '2025-10-15 06:05:00' THEN 'still running' END AS problem
FROM (SELECT *, max(created_at) OVER () AS newest FROM paired)
WHERE ends_with(name_pr, 'start') AND created_at >= DATE '2025-09-16' AND problem IS NOT NULL
