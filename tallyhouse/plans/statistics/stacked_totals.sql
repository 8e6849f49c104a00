SELECT region, sex, count(*) AS n, avg(charges) AS height, stddev_samp(charges) AS error_bar,
    sum(avg(charges)) OVER stack - avg(charges) AS stack_bottom, sum(avg(charges)) OVER stack AS stack_top
FROM insured_people
WHERE isfinite(charges) AND region IS NOT NULL AND sex IS NOT NULL
GROUP BY region, sex
WINDOW stack AS (PARTITION BY region ORDER BY sex)
