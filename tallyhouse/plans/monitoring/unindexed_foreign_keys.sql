WITH rules AS (
    SELECT *, unnest(table_constraints) AS rule FROM catalog_snapshots
    WHERE snapshot_date = DATE '2025-10-15' AND schema_name IN ('cdm', 'cmdm', 'gate')
)
SELECT DISTINCT table_id, rule.cols AS key_cols, table_name,
    coalesce(array_to_string(list_transform(rule.cols, lambda number:
        list_append([field.col_name FOR field IN table_columns IF field.col_no = number], 'expression')[1]), ', '), '')
        AS key_fields,
    table_bytes
FROM rules
WHERE rule.kind = 'f' AND len(rule.cols) > 0
  AND len(list_filter(coalesce(table_indexes, []), lambda entry: list_has_all(entry.cols, rule.cols))) = 0
