WITH sized AS (
    SELECT *,
        list_transform([table_bytes, total_bytes - table_bytes, total_bytes], lambda size:
            CASE WHEN abs(size) < 10240 THEN size || ' bytes'
                 WHEN abs(round(size / 1024 ^ 1)) < 10240 THEN round(size / 1024 ^ 1)::BIGINT || ' kB'
                 WHEN abs(round(size / 1024 ^ 2)) < 10240 THEN round(size / 1024 ^ 2)::BIGINT || ' MB'
                 WHEN abs(round(size / 1024 ^ 3)) < 10240 THEN round(size / 1024 ^ 3)::BIGINT || ' GB'
                 ELSE round(size / 1024 ^ 4)::BIGINT || ' TB' END) AS sizes
    FROM catalog_snapshots
    WHERE snapshot_date = DATE '2025-10-15' AND kind IN ('r', 'm', 'p')
      AND schema_name NOT IN ('information_schema', 'pg_catalog') AND NOT starts_with(schema_name, 'pg_toast')
)
SELECT table_id, row_number() OVER (ORDER BY total_bytes DESC NULLS LAST, table_id) AS size_rank,
    db_name, schema_name, table_name, sizes[1] AS table_size, sizes[2] AS index_size, sizes[3] AS total_size, live_rows
FROM sized
