-- uses: silver_traces, silver_trips, gold_trajectories
SELECT 'bronze' AS layer, count(*) AS row_count, count(DISTINCT source_file) AS trip_count,
       count(DISTINCT user_id) AS user_count
FROM track_points
UNION ALL SELECT 'silver_traces', count(*), count(DISTINCT source_file), count(DISTINCT user_id) FROM silver_traces
UNION ALL SELECT 'silver_trips', count(*), count(DISTINCT source_file), count(DISTINCT user_id) FROM silver_trips
UNION ALL SELECT 'gold', count(*), count(DISTINCT source_file), count(DISTINCT user_id) FROM gold_trajectories
