-- The gold points reached by a step of at least a metre, with the change of heading from the move before.
-- uses: gold_trajectories
SELECT *, (heading_deg - lag(heading_deg) OVER (PARTITION BY source_file ORDER BY point_index) + 540) % 360 - 180
    AS change
FROM gold_trajectories
WHERE step_distance_m >= 1
