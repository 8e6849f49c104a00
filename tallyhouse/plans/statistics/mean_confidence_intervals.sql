WITH measured AS (
    SELECT * FROM (
        SELECT row_id, unnest(['bmi', 'charges']) AS measure,
            unnest([bmi, charges]::DOUBLE[]) AS value
        FROM insured_people
    )
    WHERE isfinite(value)
), scoped AS (
    SELECT measure, 'all' AS scope, value FROM measured
    UNION ALL
    SELECT measure, 'sample', value FROM measured
    QUALIFY row_number() OVER (PARTITION BY measure ORDER BY md5('0:' || row_id)) <= 140
)
SELECT measure, scope, count(value) AS n, avg(value) AS mean, stddev_pop(value) / sqrt(n) AS standard_error,
    mean - 1.96 * standard_error AS low_z196, mean + 1.96 * standard_error AS high_z196,
    mean - 3 * standard_error AS low_z3, mean + 3 * standard_error AS high_z3
FROM (VALUES ('bmi', 'all'), ('bmi', 'sample'), ('charges', 'all'), ('charges', 'sample')) AS wanted (measure, scope)
LEFT JOIN scoped USING (measure, scope)
GROUP BY measure, scope
