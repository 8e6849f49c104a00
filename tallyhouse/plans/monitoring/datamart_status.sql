WITH members AS (
    SELECT datamart_name AS main_tab, datamart_name AS det_tab FROM mart_sources WHERE datamart_name IS NOT NULL
    UNION
    SELECT datamart_name, source_table FROM mart_sources WHERE datamart_name IS NOT NULL AND source_table IS NOT NULL
), latest AS (
    SELECT * FROM table_loads
    WHERE start_dttm >= DATE '2025-10-14'
    QUALIFY row_number() OVER (PARTITION BY name_table ORDER BY start_dttm DESC, id DESC) = 1
)
SELECT main_tab, det_tab, id, start_dttm, end_dttm,
    coalesce(status || if(status IN ('RUNNING', 'SUCCESSFUL'), '', ' TO DAY'), 'To Day Not Queued') AS status,
    type_engine, type_table, flow_run_id, error_desc, more_info
FROM members JOIN latest ON det_tab = name_table
