WITH readings AS (
    SELECT DISTINCT id, epoch_us(recorded_at) // 900000000 AS quarter, speed_mps,
           floor(location.lat * 100)::BIGINT AS area_y, floor(location.lon * 100)::BIGINT AS area_x
    FROM gps_traces
    WHERE abs(location.lat) <= 90 AND abs(location.lon) <= 180 AND speed_mps BETWEEN 0 AND 150
)
SELECT to_timestamp(first_quarter * 900) AS window_start, area_y, area_x, count(*) AS point_count,
       avg(speed_mps) AS mean_speed_mps, count(*) FILTER (speed_mps < 0.5) AS stopped_points
FROM (SELECT *, unnest([quarter - 1, quarter]) AS first_quarter FROM readings)
GROUP BY ALL
