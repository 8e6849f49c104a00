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
), counted AS (
    SELECT class, (SELECT count(*) FROM predictions WHERE label = class) AS support,
        (SELECT count(*) FROM predictions WHERE predicted = class) AS claimed,
        (SELECT count(*) FROM predictions WHERE label = class AND predicted = class) AS correct
    FROM classes
), scored AS (
    SELECT class::VARCHAR AS entry, coalesce(correct / nullif(claimed, 0), 0) AS p,
        coalesce(correct / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, support
    FROM counted
), entries AS (
    SELECT * FROM scored
    UNION ALL
    SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support) FROM scored HAVING count(*) > 0
    UNION ALL
    SELECT 'weighted avg', wavg(p, support), wavg(r, support), wavg(f, support), sum(support) FROM scored HAVING count(*) > 0
)
SELECT entry, p AS precision_score, r AS recall_score, f AS f1_score, support::BIGINT AS support,
    (SELECT avg((label = predicted)::INT) FROM predictions) AS accuracy
FROM entries
