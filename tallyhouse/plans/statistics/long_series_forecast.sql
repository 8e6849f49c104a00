WITH series AS (
    SELECT row_number() OVER in_time AS row_no, value, lead(value, 14) OVER in_time AS value_ahead
    FROM events
    WHERE ts IS NOT NULL AND isfinite(value)
    WINDOW in_time AS (ORDER BY ts, event_id NULLS FIRST, value)
)
SELECT *, regr_intercept(value_ahead, value) OVER () + regr_slope(value_ahead, value) OVER () * value AS predicted
FROM series
