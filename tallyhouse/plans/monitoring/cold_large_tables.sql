WITH sized AS (
    SELECT *, inserts + updates + deletes AS operations, greatest(last_analyze, last_autoanalyze) AS last_stat_upd,
        list_transform([table_bytes, total_bytes - table_bytes, total_bytes], lambda size:
            CASE WHEN abs(size) < 10240 THEN size || ' bytes'
                 WHEN abs(round(size / 1024 ^ 1)) < 10240 THEN round(size / 1024 ^ 1)::BIGINT || ' kB'
                 WHEN abs(round(size / 1024 ^ 2)) < 10240 THEN round(size / 1024 ^ 2)::BIGINT || ' MB'
                 WHEN abs(round(size / 1024 ^ 3)) < 10240 THEN round(size / 1024 ^ 3)::BIGINT || ' GB'
                 ELSE round(size / 1024 ^ 4)::BIGINT || ' TB' END) AS sizes
    FROM catalog_snapshots
    WHERE snapshot_date = DATE '2025-10-15' AND kind IN ('r', 'm') AND total_bytes >= 13 * 1024 ^ 3
      AND schema_name <> 'information_schema' AND NOT starts_with(schema_name, 'pg_')
)
SELECT table_id, db_name, schema_name, table_name,
    sizes[1] AS table_size, sizes[2] AS index_size, sizes[3] AS total_size, live_rows, operations, last_stat_upd,
    if(operations = 0, 0, 100 * operations::DOUBLE / nullif(live_rows, 0)) AS use_coef
FROM sized
WHERE coalesce(last_stat_upd::DATE <= DATE '2025-09-01', true) AND use_coef < 1
