-- uses: silver_trips
SELECT row_number() OVER (ORDER BY source_file) AS id, user_id, source_file,
       started_at AT TIME ZONE 'UTC' AS started_at, ended_at AT TIME ZONE 'UTC' AS ended_at,
       point_count::INT AS point_count, try_cast(t.distance_m AS DECIMAL(10, 2)) AS distance_m,
       try_cast(t.duration_s AS INT) AS duration_s, round(t.distance_m, 2) >= 1e8 OR t.duration_s >= 2 ^ 31 AS overflow
FROM silver_trips t
