-- uses: timed_points, silver_traces
WITH classed AS (
    SELECT *, CASE WHEN recorded_at IS NULL THEN 'time'
                   WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 THEN 'valid'
                   ELSE 'position' END AS class
    FROM timed_points
), raw AS (
    SELECT user_id, count(*) AS raw_rows, count(DISTINCT source_file) AS file_count,
           count(*) FILTER (class = 'time') AS bad_time_rows,
           count(*) FILTER (class = 'position') AS invalid_position_rows,
           count(*) FILTER (class = 'valid')
               - count(DISTINCT (source_file, recorded_at)) FILTER (class = 'valid') AS duplicate_rows
    FROM classed
    GROUP BY user_id
)
SELECT raw.*, count(point_index) AS kept_rows, count(transport_mode) AS labelled_rows,
       count(*) FILTER (speed_mps > 150) AS speed_outliers, count(DISTINCT source_file) AS track_count
FROM raw LEFT JOIN silver_traces USING (user_id)
GROUP BY ALL
