WITH counted AS (
    UNPIVOT (
        SELECT count(*) AS n_rows, count(COLUMNS(*))
        FROM (
            SELECT * REPLACE (
                if(isnan(population), NULL, population) AS population, if(isnan(rate_14d), NULL, rate_14d) AS rate_14d
            )
            FROM case_reports
        )
    ) ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_present
)
SELECT column_name, n_present, n_rows - n_present AS n_missing,
    round_even(1000 * n_missing / nullif(n_rows, 0), 0) / 10 AS missing_percent,
    row_number() OVER (ORDER BY n_present, column_name) <= 2 AS dropped
FROM counted
