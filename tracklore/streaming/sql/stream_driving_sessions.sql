WITH points AS (
    SELECT DISTINCT g.id, user_id, trip_id, recorded_at FROM gps_traces g JOIN trips t ON t.id = trip_id
), flagged AS (
    SELECT *, epoch_us(recorded_at) - epoch_us(lag(recorded_at) OVER (PARTITION BY user_id ORDER BY recorded_at))
        > 7200000000 AS starts
    FROM points
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY recorded_at) AS session FROM flagged
)
SELECT user_id, min(recorded_at) AS started_at, max(recorded_at) AS ended_at, count(*) AS point_count,
       count(DISTINCT trip_id) AS trip_count
FROM numbered
GROUP BY user_id, session
