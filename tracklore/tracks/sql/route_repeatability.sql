-- uses: point_cells, track_overlaps
WITH tracks AS (
    SELECT source_file, user_id, min(recorded_at) AS started_at,
           arg_min(cell_y, point_index) AS origin_y, arg_min(cell_x, point_index) AS origin_x,
           arg_max(cell_y, point_index) AS dest_y, arg_max(cell_x, point_index) AS dest_x
    FROM point_cells
    GROUP BY ALL
), chained AS (
    SELECT *, lag(source_file) OVER (
        PARTITION BY user_id, origin_y, origin_x, dest_y, dest_x ORDER BY started_at, source_file
    ) AS earlier_file
    FROM tracks
)
SELECT user_id, origin_y, origin_x, dest_y, dest_x, count(*) AS track_count, avg(overlap) AS mean_overlap,
       count(*) FILTER (overlap >= 0.5) AS repeat_count
FROM chained LEFT JOIN track_overlaps ON file_a = earlier_file AND file_b = source_file
GROUP BY ALL
HAVING count(*) >= 2
