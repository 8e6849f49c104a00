WITH measured AS (
    SELECT * FROM (
        SELECT unnest(['cases', 'deaths', 'population', 'rate_14d']) AS measure,
            unnest([cases, deaths, population, rate_14d]::DOUBLE[]) AS value
        FROM case_reports
    )
    WHERE isfinite(value)
), quartiles AS (
    SELECT measure, quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3
    FROM measured GROUP BY measure
)
SELECT measure, count(*) AS n, q1, median, q3,
    min(value) FILTER (value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
    max(value) FILTER (value <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
    count(*) FILTER (value < q1 - 1.5 * (q3 - q1)) AS outliers_low,
    count(*) FILTER (value > q3 + 1.5 * (q3 - q1)) AS outliers_high
FROM measured JOIN quartiles USING (measure)
GROUP BY measure, q1, median, q3
