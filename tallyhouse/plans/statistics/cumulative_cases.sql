WITH days AS (
    SELECT coalesce(territory, 'other') AS territory, try(make_date(report_year, report_month, report_day)) AS report_date,
        max(cases) AS cases, max(deaths) AS deaths
    FROM case_reports WHERE report_year BETWEEN 1000 AND 9999 GROUP BY 1, 2
)
SELECT *, (sum(coalesce(cases, 0)) OVER so_far)::BIGINT AS running_cases,
    (sum(coalesce(deaths, 0)) OVER so_far)::BIGINT AS running_deaths
FROM days
WHERE report_date IS NOT NULL
WINDOW so_far AS (PARTITION BY territory ORDER BY report_date)
