WITH split AS (
    SELECT *, row_number() OVER (ORDER BY md5('24:' || specimen_id)) <= 0.75 * count(*) OVER () AS trains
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
), scaled AS (
    SELECT *, exp(log_joint - max(log_joint) OVER (PARTITION BY specimen_id)) AS odds FROM joints
)
SELECT specimen_id, class_label, log_joint,
    if(odds / sum(odds) OVER specimen < 1e-100, 0, odds / sum(odds) OVER specimen) AS probability,
    first_value(class_label) OVER (specimen ORDER BY log_joint DESC, class_label) AS predicted
FROM scaled
WINDOW specimen AS (PARTITION BY specimen_id)
