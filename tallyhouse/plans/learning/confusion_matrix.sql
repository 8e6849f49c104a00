WITH split AS (
    SELECT *, row_number() OVER (ORDER BY md5('271:' || specimen_id)) <= 0.8 * count(*) OVER () AS trains
    FROM specimens
    WHERE label IS NOT NULL AND len(features) = 12 AND len(list_filter(features, lambda x: isfinite(x))) = 12
), measured AS (
    SELECT specimen_id, label, trains, generate_subscripts(features, 1) AS feature_no, unnest(features) AS value FROM split
), fitted AS (
    SELECT label AS class_label, feature_no, count(*) / sum(count(*)) OVER (PARTITION BY feature_no) AS prior,
        avg(value) AS mean, greatest(var_pop(value), 1e-9) AS variance
    FROM measured WHERE trains GROUP BY label, feature_no
), joints AS (
    SELECT specimen_id, label, class_label,
        ln(max(prior)) - sum(ln(2 * pi() * variance) + (value - mean) ^ 2 / variance) / 2 AS log_joint
    FROM measured JOIN fitted USING (feature_no) WHERE NOT trains GROUP BY ALL
), predictions AS (
    SELECT label, first(class_label ORDER BY log_joint DESC, class_label) AS predicted FROM joints GROUP BY specimen_id, label
), classes AS (
    SELECT label AS class FROM predictions UNION SELECT predicted FROM predictions
)
SELECT label, predicted, coalesce(n, 0) AS n_rows
FROM (SELECT class AS label, unnest((SELECT list(class) FROM classes)) AS predicted FROM classes)
LEFT JOIN (SELECT *, count(*) AS n FROM predictions GROUP BY ALL) USING (label, predicted)
