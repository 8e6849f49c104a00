SELECT DISTINCT * EXCLUDE (geo_id, rate_14d)
FROM case_reports
WHERE COLUMNS(* EXCLUDE (geo_id, rate_14d)) IS NOT NULL AND isfinite(population)
