WITH RECURSIVE bought AS (
    SELECT DISTINCT * FROM (SELECT basket_id, unnest(list_value(*COLUMNS('^item_'))) AS item, count(*) OVER () AS total FROM baskets)
    WHERE item IS NOT NULL
), held AS (
    -- Each basket with every frequent set that it holds, grown by one item at a time.
    SELECT basket_id, [item] AS item_set, total FROM bought
    QUALIFY 25 * count(*) OVER (PARTITION BY item) >= total
    UNION ALL
    SELECT basket_id, list_append(held.item_set, item), held.total FROM held JOIN bought USING (basket_id)
    WHERE item > held.item_set[-1]
    QUALIFY 25 * count(*) OVER (PARTITION BY held.item_set, item) >= held.total
), frequent AS (
    SELECT item_set, total, count(*) AS n_baskets FROM held GROUP BY ALL
)
SELECT item_set, len(item_set)::INT AS set_size, n_baskets, n_baskets / total AS support FROM frequent
