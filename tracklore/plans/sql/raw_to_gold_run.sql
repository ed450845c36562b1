-- uses: ingested_points as bronze_points, gold_trajectories
SELECT * FROM gold_trajectories
