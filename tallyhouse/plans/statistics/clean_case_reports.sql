WITH reports AS (
    SELECT * REPLACE (if(isfinite(population), population, NULL) AS population) FROM case_reports
)
SELECT DISTINCT coalesce(territory, 'other') AS territory, report_day, report_month, report_year,
    coalesce(cases, (SELECT median(cases::DOUBLE) FROM reports)) AS cases,
    coalesce(deaths, (SELECT median(deaths::DOUBLE) FROM reports)) AS deaths,
    coalesce(territory_code, 'other') AS territory_code,
    coalesce(population, (SELECT median(population) FROM reports)) AS population
FROM reports
