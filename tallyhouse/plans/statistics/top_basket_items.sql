WITH counts AS (
    SELECT item, count(*) AS occurrences
    FROM (SELECT unnest(list_value(*COLUMNS('^item_'))) AS item FROM baskets)
    WHERE item IS NOT NULL GROUP BY item
)
SELECT item, (row_number() OVER (ORDER BY occurrences DESC, item))::INT AS item_rank, occurrences,
    occurrences / sum(occurrences) OVER () AS share, occurrences / (SELECT count(*) FROM baskets) AS per_basket
FROM counts
QUALIFY item_rank <= 20
