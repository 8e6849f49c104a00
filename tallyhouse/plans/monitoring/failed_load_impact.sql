WITH RECURSIVE latest AS (
    SELECT * FROM table_loads
    WHERE start_dttm >= DATE '2025-10-14' AND name_table IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name_table ORDER BY start_dttm DESC, id DESC) = 1
), levels AS (
    -- One row per failed table and distance, with the tables first reached there and all reached so far.
    SELECT name_table, 0 AS hops, [name_table] AS frontier, [name_table] AS seen
    FROM latest WHERE status NOT IN ('RUNNING', 'SUCCESSFUL')
    UNION ALL
    SELECT name_table, hops + 1, list(DISTINCT datamart_name), seen || list(DISTINCT datamart_name)
    FROM levels JOIN mart_sources ON list_contains(frontier, source_table) AND NOT list_contains(seen, datamart_name)
    GROUP BY name_table, hops, seen
)
SELECT datamart_name, name_table AS failed_table, hops, id AS load_id, status,
    count(*) OVER (PARTITION BY name_table) AS marts_affected
FROM (SELECT name_table, hops, unnest(frontier) AS datamart_name FROM levels) JOIN latest USING (name_table)
WHERE datamart_name IN (SELECT datamart_name FROM mart_sources)
