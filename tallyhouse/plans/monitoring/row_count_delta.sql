WITH counted AS (
    SELECT snapshot_date, db_name, schema_name, table_name, live_rows
    FROM catalog_snapshots
    WHERE snapshot_date IN (DATE '2025-10-14', DATE '2025-10-15')
      AND kind IN ('r', 'm', 'p')
      AND schema_name NOT IN ('information_schema', 'pg_catalog', 'dataset', 'public', 'stage', 'store', 'work')
      AND NOT starts_with(schema_name, 'pg_toast')
      AND NOT starts_with(table_name, 'mon')
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, db_name, schema_name, table_name ORDER BY table_id DESC) = 1
)
SELECT db_name, schema_name, table_name,
    max(live_rows) FILTER (snapshot_date = DATE '2025-10-14') AS rows_yesterday,
    max(live_rows) FILTER (snapshot_date = DATE '2025-10-15') AS rows_today,
    rows_today - rows_yesterday AS delta
FROM counted
GROUP BY db_name, schema_name, table_name
