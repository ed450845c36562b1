SELECT (recorded_at AT TIME ZONE 'UTC')::DATE AS recorded_date, count(*) FILTER (is_valid) AS stored_rows,
       count(*) FILTER (is_valid IS NOT TRUE) AS quarantined_rows,
       count(DISTINCT trip_id) FILTER (is_valid) AS trip_count
FROM (
    SELECT DISTINCT id, trip_id, recorded_at, abs(location.lat) <= 90 AND abs(location.lon) <= 180 AS is_valid
    FROM gps_traces
)
GROUP BY 1
