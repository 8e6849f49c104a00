WITH measured AS (
    SELECT * FROM (
        SELECT region, unnest(['bmi', 'charges']) AS measure,
            unnest([bmi, charges]::DOUBLE[]) AS value
        FROM insured_people
    )
    WHERE isfinite(value)
), summaries AS (
    SELECT region, measure, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std,
        quantile_cont(value, [0.25, 0.5, 0.75]) AS quartiles,
        first(value ORDER BY copies DESC, value) AS mode_value, list(value ORDER BY value) AS sorted
    FROM (SELECT *, count(*) OVER (PARTITION BY region, measure, value) AS copies FROM measured)
    GROUP BY region, measure
)
SELECT region, measure, n, mean, quartiles[2] AS median, mode_value, sorted[-1] - sorted[1] AS value_range, std,
    (sorted[floor((n - 1) * 0.75)::BIGINT + 1] + sorted[ceil((n - 1) * 0.75)::BIGINT + 1]) / 2
        - (sorted[floor((n - 1) * 0.25)::BIGINT + 1] + sorted[ceil((n - 1) * 0.25)::BIGINT + 1]) / 2 AS iqr_midpoint
FROM summaries
