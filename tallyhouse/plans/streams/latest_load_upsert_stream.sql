SELECT name_table, id, start_dttm, end_dttm, status, error_desc, count(*) OVER (PARTITION BY name_table) AS n_loads
FROM table_loads
WHERE name_table IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name_table ORDER BY start_dttm DESC NULLS LAST, id DESC) = 1
