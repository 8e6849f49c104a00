WITH lines AS (
    SELECT smoker, count(*) AS n_fit, nullif(regr_slope(charges, bmi), 'NaN') AS slope,
        regr_intercept(charges, bmi) AS intercept
    FROM insured_people WHERE isfinite(bmi) AND isfinite(charges) GROUP BY smoker
)
SELECT row_id, people.smoker, coalesce(n_fit, 0) AS n_fit, slope, intercept,
    if(isfinite(bmi), intercept + slope * bmi, NULL) AS fitted
FROM insured_people AS people LEFT JOIN lines ON people.smoker IS NOT DISTINCT FROM lines.smoker
