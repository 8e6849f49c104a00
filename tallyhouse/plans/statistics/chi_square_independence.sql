WITH crossed AS (
    SELECT 'region_children' AS test_name, region AS row_level, children::VARCHAR AS col_level
    FROM insured_people WHERE region IS NOT NULL AND children IS NOT NULL
    UNION ALL
    SELECT 'sex_smoker', sex, smoker FROM insured_people WHERE sex IS NOT NULL AND smoker IN ('yes', 'no')
), cells AS (
    SELECT test_name, row_level, col_level, df, coalesce(n, 0) AS observed, by_row::DOUBLE * by_column / total AS expected
    FROM (
        SELECT test_name, count(*) AS total, (count(DISTINCT row_level) - 1) * (count(DISTINCT col_level) - 1) AS df
        FROM crossed GROUP BY ALL
    )
    JOIN (SELECT test_name, row_level, count(*) AS by_row FROM crossed GROUP BY ALL) USING (test_name)
    JOIN (SELECT test_name, col_level, count(*) AS by_column FROM crossed GROUP BY ALL) USING (test_name)
    LEFT JOIN (SELECT *, count(*) AS n FROM crossed GROUP BY ALL) USING (test_name, row_level, col_level)
), tested AS (
    SELECT *, sum(greatest(abs(observed - expected) - if(df = 1, 0.5, 0), 0) ^ 2 / expected)
        OVER (PARTITION BY test_name) AS statistic
    FROM cells
), tailed AS (
    -- The upper chi-square tail, from the power series of the incomplete gamma function.
    SELECT *, CASE WHEN statistic = 0 THEN 1 WHEN statistic > 2 * df + 100 THEN 0 ELSE 1 - list_sum(list_transform(
        range(2 * df + 300), lambda i: exp((df / 2 + i) * ln(statistic / 2) - statistic / 2 - lgamma(df / 2 + i + 1)))) END AS tail
    FROM tested
)
SELECT test_name, row_level, col_level, observed, expected, statistic, df, if(tail < 1e-9, 0, tail) AS p_value
FROM tailed
