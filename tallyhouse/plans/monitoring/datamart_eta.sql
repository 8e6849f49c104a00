WITH members AS (
    SELECT datamart_name AS main_tab, datamart_name AS det_tab FROM mart_sources WHERE datamart_name IS NOT NULL
    UNION
    SELECT datamart_name, source_table FROM mart_sources WHERE datamart_name IS NOT NULL AND source_table IS NOT NULL
), kept AS (
    SELECT *, replace(replace(replace(task_name, 'T_MART_', ''), 'LOAD__', ''), 'CALC__', '') AS det_tab,
        row_number() OVER (ORDER BY coalesce(queued_dttm, start_dttm), task_run_id) AS recency
    FROM task_runs
    WHERE start_dttm >= DATE '2025-10-11' AND contains(task_name, 'T_MART_')
), latest AS (
    SELECT * FROM kept QUALIFY recency = max(recency) OVER (PARTITION BY task_name)
), fresh AS (
    SELECT * FROM kept WHERE start_dttm >= DATE '2025-10-14' QUALIFY recency = max(recency) OVER (PARTITION BY task_name)
), usual AS (
    SELECT task_id,
        to_seconds(floor(avg(epoch_us(start_dttm) - epoch_us(queued_dttm)) / 1e6)) AS waits,
        to_seconds(floor(avg(epoch_us(end_dttm) - epoch_us(start_dttm)) / 1e6)) AS runs
    FROM kept WHERE status_cd = 'SUCCESSFUL' GROUP BY task_id
)
SELECT main_tab, latest.task_name, latest.det_tab, latest.task_id, latest.task_run_id,
    CASE WHEN fresh.status_cd IN ('RUNNING', 'SUCCESSFUL') THEN fresh.status_cd
         WHEN fresh.status_cd IS NOT NULL OR fresh.queued_dttm IS NOT NULL THEN coalesce(fresh.status_cd, '') || ' TO DAY'
         ELSE 'To Day Not Queued' END AS status,
    coalesce(fresh.queued_dttm, latest.queued_dttm) AS queued_dttm,
    fresh.queued_dttm + waits AS predict_start_dttm,
    coalesce(fresh.start_dttm, latest.start_dttm) AS start_dttm,
    fresh.start_dttm + runs AS predict_end_dttm,
    if(fresh.task_name IS NULL, latest.end_dttm, fresh.end_dttm) AS end_dttm,
    coalesce(fresh.error_desc, latest.error_desc) AS error_desc,
    coalesce(fresh.task_desc, latest.task_desc) AS task_desc
FROM latest
JOIN members ON members.det_tab = latest.det_tab
LEFT JOIN fresh ON fresh.task_name = latest.task_name
LEFT JOIN usual ON usual.task_id = latest.task_id
