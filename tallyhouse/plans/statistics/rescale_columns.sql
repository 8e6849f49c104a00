WITH measured AS (
    SELECT row_id, unnest(['bmi', 'charges']) AS measure,
        unnest([if(isfinite(bmi), bmi, NULL), if(isfinite(charges), charges, NULL)]) AS value
    FROM insured_people
)
SELECT row_id, measure,
    (value - avg(value) OVER whole) / nullif(stddev_samp(value) OVER whole, 0) AS z_sample,
    (value - avg(value) OVER whole) / nullif(stddev_pop(value) OVER whole, 0) AS z_population,
    value / nullif(sqrt(sum(value * value) OVER whole), 0) AS unit_scaled
FROM measured
WINDOW whole AS (PARTITION BY measure)
