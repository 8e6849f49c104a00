WITH measured AS (
    SELECT label, generate_subscripts(features, 1)::INT AS feature_no, unnest(features) AS value
    FROM specimens
    WHERE label IS NOT NULL AND len(features) = 12 AND len(list_filter(features, lambda x: isfinite(x))) = 12
), ranges AS (
    SELECT label, feature_no, count(*) AS total,
        min(value) - if(min(value) = max(value), 0.5, 0) AS lo, max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM measured GROUP BY label, feature_no
), counts AS (
    SELECT label, feature_no, least(1 + floor((7 * (value - lo)) / (hi - lo)), 7)::INT AS bin_no, count(*) AS n
    FROM measured JOIN ranges USING (label, feature_no) GROUP BY ALL
)
SELECT label, feature_no, bin_no, lo + (bin_no - 1) * (hi - lo) / 7 AS bin_low, lo + bin_no * (hi - lo) / 7 AS bin_high,
    coalesce(n, 0) AS n, coalesce(n, 0) / total / ((hi - lo) / 7) AS density
FROM (SELECT *, unnest(generate_series(1, 7))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (label, feature_no, bin_no)
