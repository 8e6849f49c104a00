WITH indexes AS (
    SELECT * EXCLUDE (entry), entry.* REPLACE (coalesce(entry.cols, []) AS cols)
    FROM (
        SELECT *, unnest(table_indexes) AS entry FROM catalog_snapshots
        WHERE snapshot_date = DATE '2025-10-15' AND schema_name IN ('cdm', 'cmdm', 'gate')
    )
)
SELECT table_id, index_id, table_name, index_name, is_primary IS TRUE AS is_primary, scans, index_bytes, table_bytes,
    inserts + updates + deletes AS operations,
    count(*) OVER (PARTITION BY table_id) AS index_count,
    count(DISTINCT cols) OVER (PARTITION BY table_id) AS distinct_index_cols,
    coalesce(table_bytes = 0 OR operations = 0 OR index_count <> distinct_index_cols, false) AS deletable
FROM indexes
WHERE scans < 50 AND (indexes.is_primary IS TRUE OR is_unique IS NOT TRUE)
  AND len(list_filter(coalesce(table_constraints, []),
        lambda rule: rule.kind = 'f' AND len(rule.cols) > 0 AND list_has_all(indexes.cols, rule.cols))) = 0
