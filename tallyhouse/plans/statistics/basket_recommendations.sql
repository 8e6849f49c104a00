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
), rules AS (
    SELECT a.item_set AS antecedent, c.item_set[1] AS item, whole.n_baskets / a.n_baskets AS confidence,
        confidence * whole.total / c.n_baskets AS lift
    FROM frequent AS whole
    JOIN frequent AS c ON len(c.item_set) = 1 AND list_contains(whole.item_set, c.item_set[1])
    JOIN frequent AS a ON a.item_set = list_filter(whole.item_set, lambda other: other <> c.item_set[1])
    WHERE 5 * whole.n_baskets >= a.n_baskets
        AND 10000::HUGEINT * whole.n_baskets * whole.total >= 10001::HUGEINT * a.n_baskets * c.n_baskets
), best AS (
    SELECT basket_id, rules.* FROM held JOIN rules ON item_set = antecedent ANTI JOIN bought USING (basket_id, item)
    QUALIFY row_number() OVER (PARTITION BY basket_id, item ORDER BY confidence DESC, len(antecedent), antecedent) = 1
)
SELECT basket_id, item, row_number() OVER (PARTITION BY basket_id ORDER BY confidence DESC, item)::INT AS item_rank,
    antecedent, confidence, lift
FROM best
