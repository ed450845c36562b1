-- Each move that has a next move, with the turn to it and whether its track is a training track.
-- uses: track_moves, silver_trips
WITH moves AS (
    SELECT source_file, point_index, lead(change) OVER (PARTITION BY source_file ORDER BY point_index) AS coming
    FROM track_moves
)
SELECT source_file, point_index, user_id, started_at < '2024-10-01' AS is_training,
       CASE WHEN abs(coming) < 45 THEN 'straight' WHEN abs(coming) >= 170 THEN 'u_turn'
            WHEN coming < 0 THEN 'left' ELSE 'right' END AS actual
FROM moves JOIN silver_trips USING (source_file)
WHERE coming IS NOT NULL
