WITH unknown AS (
    SELECT source_table, count(DISTINCT datamart_name) AS n_marts
    FROM mart_sources
    WHERE datamart_name IS NOT NULL AND source_table IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM table_loads WHERE name_table = source_table)
    GROUP BY source_table
)
SELECT *,
    (SELECT min(name_table) FROM table_loads WHERE upper(trim(name_table)) = upper(trim(source_table))) AS likely_meant
FROM unknown
