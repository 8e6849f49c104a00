WITH measured AS (
    SELECT label, generate_subscripts(features, 1)::INT AS feature_no, unnest(features) AS value
    FROM specimens
    WHERE len(features) = 12 AND len(list_filter(features, lambda x: isfinite(x))) = 12
), shapes AS (
    SELECT feature_no, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth,
        min(value) AS min_value, median(value) AS median, max(value) AS max_value
    FROM measured GROUP BY feature_no HAVING min(value) < max(value)
), grid AS (
    SELECT *, min_value + (point_no - 1) * (max_value - min_value) / 99 AS x
    FROM (SELECT *, unnest(generate_series(1, 100))::INT AS point_no FROM shapes)
)
SELECT feature_no, point_no, x, avg(exp(-pow((x - value) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density,
    bandwidth, min_value, median, max_value
FROM grid JOIN measured USING (feature_no)
GROUP BY ALL
