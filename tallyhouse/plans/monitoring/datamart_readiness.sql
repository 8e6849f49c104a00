WITH members AS (
    SELECT datamart_name AS main_tab, datamart_name AS det_tab FROM mart_sources WHERE datamart_name IS NOT NULL
    UNION
    SELECT datamart_name, source_table FROM mart_sources WHERE datamart_name IS NOT NULL AND source_table IS NOT NULL
), latest AS (
    SELECT * FROM table_loads
    WHERE start_dttm >= DATE '2025-10-14'
    QUALIFY row_number() OVER (PARTITION BY name_table ORDER BY start_dttm DESC, id DESC) = 1
)
SELECT main_tab, count(*) AS n_members,
    count(*) FILTER (status = 'SUCCESSFUL') AS n_successful,
    count(*) FILTER (status = 'RUNNING') AS n_running,
    count(*) - count(id) AS n_not_loaded,
    count(id) FILTER (status IS NULL OR status NOT IN ('RUNNING', 'SUCCESSFUL')) AS n_troubled,
    bool_and(status IS NOT DISTINCT FROM 'SUCCESSFUL') AS ready
FROM members LEFT JOIN latest ON det_tab = name_table
GROUP BY main_tab
