WITH territories AS (
    SELECT coalesce(territory, 'other') AS territory, count(*) AS n_reports,
        count(DISTINCT [report_year, report_month, report_day]) AS n_days
    FROM case_reports WHERE deaths > 3000 GROUP BY 1
)
SELECT *, (sum(n_days) OVER ())::BIGINT AS total_days FROM territories
