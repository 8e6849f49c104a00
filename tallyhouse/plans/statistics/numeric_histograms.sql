WITH measured AS (
    SELECT * FROM (
        SELECT unnest(['age', 'bmi', 'children', 'charges']) AS measure,
            unnest([age, bmi, children, charges]::DOUBLE[]) AS value
        FROM insured_people
    )
    WHERE isfinite(value)
), ranges AS (
    SELECT measure, count(*) AS total,
        min(value) - if(min(value) = max(value), 0.5, 0) AS lo, max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM measured GROUP BY measure
), counts AS (
    SELECT measure, least(1 + floor((10 * (value - lo)) / (hi - lo)), 10)::INT AS bin_no, count(*) AS n
    FROM measured JOIN ranges USING (measure) GROUP BY ALL
)
SELECT measure, bin_no, lo + (bin_no - 1) * (hi - lo) / 10 AS bin_low, lo + bin_no * (hi - lo) / 10 AS bin_high,
    coalesce(n, 0) AS n
FROM (SELECT *, unnest(generate_series(1, 10))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (measure, bin_no)
