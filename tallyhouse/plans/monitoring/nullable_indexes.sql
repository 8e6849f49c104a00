WITH indexes AS (
    SELECT * EXCLUDE (entry), entry.* REPLACE (coalesce(entry.cols, []) AS cols)
    FROM (
        SELECT *, unnest(table_indexes) AS entry FROM catalog_snapshots
        WHERE snapshot_date = DATE '2025-10-15' AND schema_name IN ('cdm', 'cmdm', 'gate')
    )
)
SELECT table_id, index_id, table_name, index_name, field.col_name AS nullable_field, index_bytes
FROM (SELECT *, unnest(table_columns) AS field FROM indexes)
WHERE is_unique IS NOT TRUE AND is_partial IS NOT TRUE AND field.col_no = cols[1] AND field.not_null IS NOT TRUE
