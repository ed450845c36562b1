-- uses: gold_trajectories
WITH flagged AS (
    SELECT *, point_index > 0 AND transport_mode IS DISTINCT FROM
        lag(transport_mode) OVER (PARTITION BY source_file ORDER BY point_index) AS starts
    FROM gold_trajectories
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY source_file ORDER BY point_index))::INT AS leg_no FROM flagged
)
SELECT source_file, leg_no, transport_mode, min(recorded_at) AS started_at, max(recorded_at) AS ended_at,
       count(*) AS point_count, coalesce(sum(step_distance_m), 0) AS distance_m, max(speed_mps) AS max_speed_mps
FROM numbered
GROUP BY ALL
