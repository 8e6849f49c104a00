WITH measured AS (
    SELECT * FROM (
        SELECT unnest(['age', 'bmi', 'children', 'charges']) AS measure,
            unnest([age, bmi, children, charges]::DOUBLE[]) AS value
        FROM insured_people
    )
    WHERE isfinite(value)
), shapes AS (
    SELECT measure, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth, min(value) AS lo, max(value) AS hi
    FROM measured GROUP BY measure HAVING min(value) < max(value)
), grid AS (
    SELECT *, lo + (point_no - 1) * (hi - lo) / 99 AS x
    FROM (SELECT *, unnest(generate_series(1, 100))::INT AS point_no FROM shapes)
)
SELECT measure, point_no, x, avg(exp(-pow((x - value) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density,
    bandwidth
FROM grid JOIN measured USING (measure)
GROUP BY ALL
