WITH indexes AS (
    SELECT * EXCLUDE (entry), entry.* REPLACE (coalesce(entry.cols, []) AS cols)
    FROM (
        SELECT *, unnest(table_indexes) AS entry FROM catalog_snapshots
        WHERE snapshot_date = DATE '2025-10-15' AND schema_name IN ('cdm', 'cmdm', 'gate')
    )
)
SELECT table_id, min(index_id) AS first_index_id, table_name, count(*) AS index_count,
    sum(index_bytes)::BIGINT AS group_bytes,
    string_agg(format('idx={}, size={}', index_name, index_bytes), '; ' ORDER BY index_id) AS duplicated_indexes
FROM indexes
GROUP BY table_id, table_name, cols, coalesce(op_classes, []), coalesce(collations, [])
HAVING count(*) > 1
