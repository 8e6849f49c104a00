WITH measured AS (
    SELECT * FROM (
        SELECT unnest(['age', 'bmi', 'children', 'charges']) AS measure,
            unnest([age, bmi, children, charges]::DOUBLE[]) AS value
        FROM insured_people
    )
    WHERE isfinite(value)
), summaries AS (
    SELECT measure, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std,
        quantile_cont(value, [0.25, 0.5, 0.75]) AS quartiles,
        first(value ORDER BY copies DESC, value) AS mode_value, list(value ORDER BY value) AS sorted
    FROM (SELECT *, count(*) OVER (PARTITION BY measure, value) AS copies FROM measured)
    GROUP BY measure
)
SELECT measure, coalesce(n, 0) AS n, mean, std, sorted[1] AS min_value,
    quartiles[1] AS q1, quartiles[2] AS median, quartiles[3] AS q3,
    sorted[-1] AS max_value, mode_value, sorted[-1] - sorted[1] AS value_range,
    (sorted[floor((n - 1) * 0.75)::BIGINT + 1] + sorted[ceil((n - 1) * 0.75)::BIGINT + 1]) / 2
        - (sorted[floor((n - 1) * 0.25)::BIGINT + 1] + sorted[ceil((n - 1) * 0.25)::BIGINT + 1]) / 2 AS iqr_midpoint
FROM (SELECT unnest(['age', 'bmi', 'children', 'charges']) AS measure) LEFT JOIN summaries USING (measure)
