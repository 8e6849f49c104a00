WITH timed AS (
    SELECT task_id, epoch_us(start_dttm) - epoch_us(queued_dttm) AS waited,
        (epoch_us(end_dttm) - epoch_us(start_dttm))::DOUBLE AS ran
    FROM task_runs
    WHERE status_cd = 'SUCCESSFUL' AND start_dttm IS NOT NULL AND end_dttm IS NOT NULL
), fences AS (
    SELECT task_id, 2.5 * quantile_cont(ran, 0.75) - 1.5 * quantile_cont(ran, 0.25) AS fence FROM timed GROUP BY task_id
)
SELECT task_id, count(*) AS n_runs, avg(waited) / 1e6 AS mean_wait_seconds, avg(ran) / 1e6 AS mean_run_seconds,
    median(ran) / 1e6 AS median_run_seconds, fence / 1e6 AS fence_seconds, count(*) FILTER (ran > fence) AS n_slow
FROM timed JOIN fences USING (task_id)
GROUP BY task_id, fence
