WITH measured AS (
    SELECT * FROM (
        SELECT row_id, unnest(['age', 'bmi', 'charges', 'children']) AS measure,
            unnest([age, bmi, charges, children]::DOUBLE[]) AS value
        FROM insured_people
    )
    WHERE isfinite(value)
), paired AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS n, nullif(corr(a.value, b.value), 'NaN') AS r
    FROM measured AS a JOIN measured AS b USING (row_id)
    GROUP BY ALL
)
SELECT measure_a, measure_b, coalesce(n, 0) AS n, r
FROM (
    VALUES ('age', 'bmi'), ('age', 'charges'), ('age', 'children'), ('bmi', 'charges'), ('bmi', 'children'), ('charges', 'children')
) AS wanted (measure_a, measure_b)
LEFT JOIN paired USING (measure_a, measure_b)
