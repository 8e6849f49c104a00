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
SELECT a.item_set AS antecedent, c.item_set AS consequent, whole.n_baskets, whole.n_baskets / whole.total AS support,
    whole.n_baskets / a.n_baskets AS confidence, confidence * whole.total / c.n_baskets AS lift,
    10 * whole.n_baskets >= 3 * a.n_baskets
        AND 10000::HUGEINT * whole.n_baskets * whole.total >= 10001::HUGEINT * a.n_baskets * c.n_baskets AS strong
FROM frequent AS whole
JOIN frequent AS a ON list_has_all(whole.item_set, a.item_set)
JOIN frequent AS c ON c.item_set = list_filter(whole.item_set, lambda item: NOT list_contains(a.item_set, item))
WHERE 5 * whole.n_baskets >= a.n_baskets
