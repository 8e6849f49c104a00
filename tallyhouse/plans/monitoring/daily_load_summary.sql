SELECT start_dttm::DATE AS load_date, type_engine, count(*) AS n_loads, count(DISTINCT name_table) AS n_tables,
    count(*) FILTER (status = 'FAILED') AS n_failed,
    avg(epoch_us(end_dttm) - epoch_us(start_dttm)) FILTER (status = 'SUCCESSFUL') / 1e6 AS mean_seconds
FROM table_loads
WHERE start_dttm >= DATE '2025-10-08'
GROUP BY ALL
