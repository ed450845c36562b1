-- uses: gold_trajectories
WITH flagged AS (
    SELECT *, point_index = 0 OR recorded_at > INTERVAL 1200 SECOND
        + lag(recorded_at) OVER (PARTITION BY source_file ORDER BY point_index) AS starts
    FROM gold_trajectories
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY source_file ORDER BY point_index) - 1)::INT AS journey_no
    FROM flagged
)
SELECT source_file, journey_no, user_id, min(recorded_at) AS started_at, max(recorded_at) AS ended_at,
       count(*) AS point_count, coalesce(sum(step_distance_m) FILTER (NOT starts), 0) AS distance_m
FROM numbered
GROUP BY ALL
