SELECT column_name, value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM (SELECT unnest(['sex', 'smoker', 'region']) AS column_name, unnest([sex, smoker, region]) AS value FROM insured_people)
WHERE value IS NOT NULL
GROUP BY column_name, value
