WITH counts AS (
    SELECT age, region, count(*) AS observed FROM insured_people
    WHERE age IS NOT NULL AND region IN ('northeast', 'northwest', 'southeast', 'southwest')
    GROUP BY ALL
), tested AS (
    SELECT age, sum(observed)::BIGINT AS n, (4 * sum(observed * observed) - n * n) / n AS statistic, 3::BIGINT AS df
    FROM counts GROUP BY age
), tailed AS (
    -- The upper chi-square tail, from the power series of the incomplete gamma function.
    SELECT *, CASE WHEN statistic = 0 THEN 1 WHEN statistic > 2 * df + 100 THEN 0 ELSE 1 - list_sum(list_transform(
        range(2 * df + 300), lambda i: exp((df / 2 + i) * ln(statistic / 2) - statistic / 2 - lgamma(df / 2 + i + 1)))) END AS tail
    FROM tested
)
SELECT age, n, statistic, df, if(tail < 1e-9, 0, tail) AS p_value, tail < 0.05 AS rejected FROM tailed
