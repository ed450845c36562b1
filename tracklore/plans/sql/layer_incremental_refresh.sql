-- uses: ingested_points as bronze_points, silver_trips
SELECT *, user_id IN (
    SELECT split_part(file_path, '/', 1) FROM raw_files
    WHERE modified_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
      AND regexp_full_match(file_path, '[^/]+/(labels\.txt|Trajectory/[^/]*\.plt)')
) AS refreshed
FROM silver_trips
