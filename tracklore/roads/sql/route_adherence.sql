-- uses: plan_distances
WITH points AS (
    SELECT trip_id, user_id, recorded_at, point_index, min(distance_m) > 50 AS is_off FROM plan_distances GROUP BY ALL
), runs AS (
    SELECT *, point_index - coalesce(max(point_index) FILTER (NOT is_off)
        OVER (PARTITION BY trip_id ORDER BY point_index), -1) AS run_length
    FROM points
)
SELECT trip_id, user_id, count(*) AS point_count, count(*) FILTER (is_off) AS off_points,
       max(run_length) AS longest_off_run, min(recorded_at) FILTER (is_off) AS first_off_at
FROM runs
GROUP BY ALL
