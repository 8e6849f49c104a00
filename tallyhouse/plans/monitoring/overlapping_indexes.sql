WITH indexes AS (
    SELECT * EXCLUDE (entry), entry.* REPLACE (coalesce(entry.cols, []) AS cols)
    FROM (
        SELECT *, unnest(table_indexes) AS entry FROM catalog_snapshots
        WHERE snapshot_date = DATE '2025-10-15' AND schema_name IN ('cdm', 'cmdm', 'gate')
    )
)
SELECT a.table_id, a.index_id, b.index_id AS covering_index_id, a.table_name,
    coalesce(array_to_string(list_transform(a.cols, lambda number:
        list_append([field.col_name FOR field IN a.table_columns IF field.col_no = number], 'expression')[1]), ', '), '')
        AS intersected_cols,
    format('idx={} , size={}; idx={} , size={}', a.index_name, a.index_bytes, b.index_name, b.index_bytes)
        AS intersected_indexes
FROM indexes AS a JOIN indexes AS b ON a.table_id = b.table_id AND a.index_id < b.index_id
WHERE list_has_all(b.cols, a.cols)
